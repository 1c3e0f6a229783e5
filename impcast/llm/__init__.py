"""Operators that prepare text corpora for language-model training.

Each module holds one operator with a general DataFrame interface and, at its
end, the job ``(spark, folder) -> DataFrame`` that applies it to the
``documents`` table of a folder. Nothing outside this package imports it.
"""
