"""Text annotation and embedding combination on Spark.

Raw texts become documents, sentences and tokens with character spans;
tokens are split at camel-case and digit boundaries or cleaned of punctuation;
the word or sentence vectors of several models are combined element by
element.  Every operation is a DataFrame expression or a ``pyspark.ml`` stage.
"""

__version__ = "0.1.0"
