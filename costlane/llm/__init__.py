"""Jobs that prepare text for language-model training: cleaning, filtering,
de-duplication, decontamination, mixing, sharding and token storage.

Each module holds one operator over DataFrames and the job that applies it to
a folder of Parquet tables. Nothing else in the package imports this one.
"""
