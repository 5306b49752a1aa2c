"""Secret scans over a trigram index.

Each rule's regular expression is turned into a Boolean trigram query: an OR of
sets of three-letter stretches, one set of which any match must contain. The
postings list the texts that hold each stretch; grouping them by text
intersects the lists. Only texts that satisfy a rule's query are searched with
its expression. A rule without mandatory stretches searches every text.

All of it is DataFrame functions. Texts are known to the index by hash, so equal
texts share their postings.
"""

from __future__ import annotations

import re
from dataclasses import dataclass
from functools import reduce

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from reviewloom.llm.texts import documents

GAP = "\0"  # stands for anything between literal stretches
MAX_BRANCHES = 64
BITS = 62  # trigrams told apart by one whole number


@dataclass(frozen=True)
class Rule:
    """An expression whose matches count if the given group has at least ``least`` characters."""

    kind: str
    pattern: str
    group: int = 0
    least: int = 1


BASE_RULES = (
    Rule("assign", r"""(?i)(password|passwd|secret|token|api_?key)["']?\x20*[:=]\x20*["']?([A-Za-z0-9+/_.=-]+)""", 2, 8),
    Rule("access", r"AKIA[A-Z0-9]+", 0, 16),
    Rule("hex", r"[0-9a-f]{32,}"),
)
MORE_RULES = (
    Rule("private_key", r"-----BEGIN [A-Z ]*PRIVATE KEY-----"),
    Rule("github", r"gh[opsur]_[A-Za-z0-9]{36,}"),
    Rule("slack", r"xox[abprs]-[A-Za-z0-9-]{10,}"),
    Rule("google", r"AIza[A-Za-z0-9_-]{35}"),
)
RULES = BASE_RULES + MORE_RULES


def _stretches(parsed) -> set[str]:
    """What a match can look like: literal stretches with gaps between, one string per way."""
    ways = {""}
    for kind, value in parsed:
        name = str(kind)
        if name == "LITERAL":
            found = {chr(value)}
        elif name == "IN" and len(value) <= 8 and all(str(k) == "LITERAL" for k, _ in value):
            found = {chr(v) for _, v in value}
        elif name == "SUBPATTERN":
            found = _stretches(value[3])
        elif name == "BRANCH":
            found = set().union(*map(_stretches, value[1]))
        elif name == "MAX_REPEAT" and value[:2] == (0, 1):
            found = {""} | _stretches(value[2])
        elif name == "MAX_REPEAT" and value[0]:
            found = {w + GAP for w in _stretches(value[2])}
        else:
            found = {GAP}
        if len(ways) * len(found) > MAX_BRANCHES:
            found = {GAP}
        ways = {a + b for a in ways for b in found}
    return ways


def trigram_query(pattern: str) -> list[list[str]]:
    """Sets of lower-case trigrams, one of which every match contains in full; none if a match may lack them."""
    ways = _stretches(re._parser.parse(pattern))
    sets = {frozenset(s[i : i + 3].lower() for s in way.split(GAP) for i in range(len(s) - 2)) for way in ways}
    # A set that contains another asks for more than is needed.
    return [] if frozenset() in sets else sorted(sorted(a) for a in sets if not any(b < a for b in sets))


def postings(docs: DataFrame, trigrams: list[str]) -> DataFrame:
    """The inverted index: a row (trigram, text_key) for each of ``trigrams`` in each text."""
    text = F.lower("text")
    held = F.filter(F.array(*(F.when(F.contains(text, F.lit(t)), i) for i, t in enumerate(trigrams))), lambda i: i.isNotNull())
    return docs.select(F.explode(held).alias("trigram"), F.xxhash64("text").alias("text_key"))


def candidates(docs: DataFrame, rules: tuple[Rule, ...]) -> DataFrame:
    """Text keys with a column per rule (by place) that says whether the text satisfies the rule's trigram query."""
    queries = {i: q for i, r in enumerate(rules) if (q := trigram_query(r.pattern))}
    trigrams = sorted({t for q in queries.values() for way in q for t in way})
    at = {t: divmod(i, BITS) for i, t in enumerate(trigrams)}
    words = range(-(-len(trigrams) // BITS))
    bit = F.expr(f"shiftleft(1L, trigram % {BITS})")
    held = postings(docs, trigrams).groupBy("text_key").agg(
        *(F.bit_or(F.when(F.floor(F.col("trigram") / BITS) == w, bit).otherwise(F.lit(0).cast("long"))).alias(f"held_{w}") for w in words)
    )

    def satisfied(way: list[str]) -> Column:
        needs = {w: sum(1 << at[t][1] for t in way if at[t][0] == w) for w in words}
        return reduce(Column.__and__, (F.col(f"held_{w}").bitwiseAND(F.lit(n)) == n for w, n in needs.items() if n))

    columns = {i: reduce(Column.__or__, map(satisfied, q)) for i, q in queries.items()}
    return held.select("text_key", *(c.alias(f"may_{i}") for i, c in columns.items())).where(reduce(Column.__or__, (F.col(f"may_{i}") for i in columns)))


def _spans(text: Column, rule: Rule, place: int) -> Column:
    """All matches of a rule as (start, place of the rule, end), leftmost first and without overlap.

    Positions count code points. They follow from the lengths of the matches and of what lies between.
    """
    pattern = F.lit(rule.pattern)
    found = F.arrays_zip(
        F.transform(F.split(text, rule.pattern, -1), lambda s: F.length(s)).alias("between"),
        F.transform(F.regexp_extract_all(text, pattern, F.lit(0)), lambda s: F.length(s)).alias("size"),
        F.transform(F.regexp_extract_all(text, pattern, F.lit(rule.group)), lambda s: F.length(s)).alias("counted"),
    )
    none = F.expr("cast(array() as array<struct<start:int,place:int,end:int>>)")
    walked = F.aggregate(
        F.filter(found, lambda m: m["size"].isNotNull()),
        F.struct(F.lit(0).alias("at"), none.alias("spans")),
        lambda state, m: F.struct(
            (state["at"] + m["between"] + m["size"]).alias("at"),
            F.when(
                m["counted"] >= rule.least,
                F.concat(
                    state["spans"],
                    F.array(
                        F.struct(
                            (state["at"] + m["between"]).alias("start"),
                            F.lit(place).alias("place"),
                            (state["at"] + m["between"] + m["size"]).alias("end"),
                        )
                    ),
                ),
            )
            .otherwise(state["spans"])
            .alias("spans"),
        ),
    )
    return F.when(text.rlike(rule.pattern), walked["spans"]).otherwise(none)


def find_secrets(docs: DataFrame, rules: tuple[Rule, ...] = RULES) -> DataFrame:
    """``docs`` with one more last column: spans of secrets in its column ``text``.

    Spans are (start, place of the rule in ``rules``, end), sorted; null and empty
    text have none. Every row stays, repeated ones and null ids included; an
    existing column ``secret_spans`` is replaced.
    """
    kept = [F.col(c) for c in docs.columns if c != "secret_spans"]
    keyed = docs.select(F.struct(*kept).alias("row"), F.coalesce("text", F.lit("")).alias("text"))
    keyed = keyed.withColumn("text_key", F.xxhash64("text"))
    found = keyed.join(candidates(keyed.select("text"), rules), "text_key", "left")
    spans = [
        F.when(F.col(f"may_{i}"), _spans(F.col("text"), r, i)) if f"may_{i}" in found.columns else _spans(F.col("text"), r, i)
        for i, r in enumerate(rules)
    ]
    none = F.expr("cast(array() as array<struct<start:int,place:int,end:int>>)")
    return found.select("row.*", F.array_sort(F.concat(*(F.coalesce(s, none) for s in spans))).alias("secret_spans"))


def redacted(text: Column, spans: Column) -> Column:
    """The text with each stretch covered by spans replaced by ``[secret]``; null text stays null."""
    walked = F.aggregate(
        spans,
        F.struct(F.lit(0).alias("at"), F.lit("").alias("out")),
        lambda state, s: F.when(
            s["start"] >= state["at"],
            F.struct(
                s["end"].alias("at"),
                F.concat(state["out"], F.substr(text, state["at"] + 1, s["start"] - state["at"]), F.lit("[secret]")).alias("out"),
            ),
        ).otherwise(F.struct(F.greatest(state["at"], s["end"]).alias("at"), state["out"].alias("out"))),
    )
    return F.when(F.size(spans) > 0, F.concat(walked["out"], F.substr(text, walked["at"] + 1))).otherwise(text)


def document_secrets(spark: SparkSession, data_dir: str) -> DataFrame:
    """Secrets in every document: counts of the three base kinds, a digest of their spans, and all spans."""
    found = find_secrets(documents(spark, data_dir).select("doc_id", "text"))
    spans, kinds = F.col("secret_spans"), F.array(*(F.lit(r.kind) for r in RULES))
    named = lambda of: F.array_join(F.transform(of, lambda s: F.concat_ws(":", F.get(kinds, s["place"]), s["start"], s["end"])), ",")
    count = lambda place: F.size(F.filter(spans, lambda s: s["place"] == place)).cast("long")
    return found.select(
        "doc_id",
        *(count(i).alias(f"n_{r.kind}") for i, r in enumerate(BASE_RULES)),
        F.sha2(named(F.filter(spans, lambda s: s["place"] < len(BASE_RULES))), 256).alias("base_sha256"),
        named(spans).alias("spans"),
    )
