"""Quality and toxicity scores of whole texts by hashed n-gram models."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from tessera.llm.ftrl import Settings, held_out, score, train

#: Junk shows in single marks and repeated words, so words and neighbours suffice.
QUALITY = Settings()
#: Few words make a text toxic: strong L1 steps keep those and drop the rest.
TOXICITY = Settings(skip_grams=True, l1=8.0, rate=2.0, passes=5)


def classify(docs: DataFrame, labels: DataFrame, label: str, settings: Settings, least: float) -> DataFrame:
    """Per row of ``docs(doc_id, text)``: ``doc_id, held_out, score, predicted`` (1 from a score of ``least``).

    Learns ``label`` from ``labels`` outside the held-out third; the text is
    the only input of a score.
    """
    found = score(docs, train(docs, labels, label, settings), settings)
    return found.select("doc_id", held_out(F.col("doc_id")).alias("held_out"), "score",
                        (F.col("score") >= least).cast("int").alias("predicted"))


def quality(docs: DataFrame, labels: DataFrame) -> DataFrame:
    """Scores near 1 mark texts worth learning from."""
    return classify(docs, labels, "quality", QUALITY, 0.5)


def toxicity(docs: DataFrame, labels: DataFrame) -> DataFrame:
    """Scores near 1 mark toxic texts."""
    return classify(docs, labels, "toxic", TOXICITY, 0.7)
