"""Training-data operators: cleaning, deduplicating, scoring, mixing and tokenizing text corpora.

Every operator takes DataFrames and keyword arguments and returns a DataFrame;
``logscope.llm.queries`` runs each of them over whole stored tables.
"""
