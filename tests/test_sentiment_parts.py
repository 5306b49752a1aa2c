"""The parts of a sentiment score: named rules, and effects that add up to the score."""

from __future__ import annotations

import math
from reviewloom.plans import enrichment as pen

LEXICON = [("good", 2.0, "word"), ("bad", -2.0, "word"), ("very", 0.3, "booster"), ("not", 0.0, "negator"), ("never", 0.0, "negator"), ("without", 0.0, "negator")]


def test_effects_make_up_the_score(spark, sf001):
    scores = {r["review_id"]: r["sentiment_score"] for r in pen.score_review_sentiment(spark, sf001).collect()}
    rows = pen.explain_review_sentiment(spark, sf001).collect()
    assert len(rows) == len(scores) > 0
    for r in rows:
        total = sum(p["effect"] for p in r["parts"])
        total += math.copysign(r["emphasis"], total) if abs(total) > 1e-12 else 0
        assert r["sentiment_score"] == scores[r["review_id"]]
        assert abs(total / math.sqrt(total * total + 15) - r["sentiment_score"]) < 1e-4
