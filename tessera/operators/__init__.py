"""Spark ML pipeline stages that append annotation columns."""

from .aggregate import Aggregator, SentenceEmbeddingsAggregator, WordEmbeddingsAggregator
from .camel import CamelCaseTokenizer
from .embeddings import SentenceEmbeddings, WordEmbeddings
from .punctuation import PunctuationCleaner

__all__ = [
    "Aggregator",
    "CamelCaseTokenizer",
    "PunctuationCleaner",
    "SentenceEmbeddings",
    "SentenceEmbeddingsAggregator",
    "WordEmbeddings",
    "WordEmbeddingsAggregator",
]
