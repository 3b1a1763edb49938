"""Finding credentials in texts, in DataFrame functions only.

Known forms are matched by pattern: values assigned to a password, secret, token or API
key, access key ids, and long hexadecimal numbers. Beyond them, every long run of letters
and digits is tested for randomness. In web addresses and paths a key follows ordinary
words, so long parts between slashes, and between slashes, hyphens and underscores, are
tested as well as the whole run. The encoding (hexadecimal, base 32 or base 64) is
inferred from the characters; then a chi-squared test of even use of the alphabet, a runs
test and a serial-correlation test each say how unlikely a random key is to look like it.

A run or part is ordinary text if randomness is rejected; all others are reported, but for
parts of reported ones. Long runs can
be rejected with more certainty than short ones, so the false-discovery rate is held
within each class of length (Benjamini-Hochberg over binned p-values of all documents).

Spans are in characters, end exclusive. Defined results: a null text has no spans; spans
of different kinds may overlap; equal texts get equal spans.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from deskpulse.llm.fingerprint import let
from deskpulse.llm.shared import stored

#: Kinds in their order, each with its pattern, the group that must be long enough, and its least length.
KINDS = {
    "assign": (r"""(?i)(password|passwd|secret|token|api_?key)["']?\x20*[:=]\x20*["']?([A-Za-z0-9+/_.=-]+)""", 2, 8),
    "access": (r"AKIA[A-Z0-9]{12,}", 0, 16),
    "hex": (r"[0-9a-f]{32,}", 0, 32),
}
#: Long runs, their parts between slashes, and those between slashes, hyphens and underscores.
RANDOM = (r"[A-Za-z0-9+/_-]{20,}", r"[A-Za-z0-9+_-]{20,}", r"[A-Za-z0-9+]{20,}")
HEX = "0123456789abcdef"
BASE32 = "ABCDEFGHIJKLMNOPQRSTUVWXYZ234567"
BASE64 = "ABCDEFGHIJKLMNOPQRSTUVWXYZabcdefghijklmnopqrstuvwxyz0123456789+/"
#: Share of random keys that may be taken for ordinary text, and steps of log10(p) a unit.
FALSE_REJECTIONS, STEPS = 0.01, 10


def matches(text: Column, pattern: str, group: int = 0) -> Column:
    """Start, end, whole match and one group of every match, leftmost first."""
    found = F.arrays_zip(F.split(text, pattern, -1).alias("gap"),
                         F.regexp_extract_all(text, F.lit(pattern), F.lit(0)).alias("match"),
                         F.regexp_extract_all(text, F.lit(pattern), F.lit(group)).alias("group"))
    kind = "array<struct<start: int, end: int, match: string, group: string>>"
    start = F.struct(F.lit(0).alias("at"), F.array().cast(kind).alias("found"))

    def add(seen: Column, x: Column) -> Column:
        at = seen["at"] + F.length(x["gap"])
        end = at + F.coalesce(F.length(x["match"]), F.lit(0))
        span = F.struct(at.alias("start"), end.alias("end"), x["match"].alias("match"), x["group"].alias("group"))
        return F.struct(end.alias("at"), F.concat(seen["found"], F.array(span)).alias("found"))

    spans = F.aggregate(found, start, add, lambda seen: F.filter(seen["found"], lambda x: x["match"].isNotNull()))
    return F.when(F.regexp_like(text, F.lit(pattern)), spans).otherwise(F.array().cast(kind))


def known_spans(text: Column) -> Column:
    """Spans of all known forms."""
    def of_kind(order: int, kind: str) -> Column:
        pattern, group, least = KINDS[kind]
        long_enough = F.filter(matches(text, pattern, group), lambda x: F.length(x["group"]) >= least)
        return F.transform(long_enough, lambda x: span(x, order, kind))

    return F.concat(*(of_kind(order, kind) for order, kind in enumerate(KINDS)))


def span(x: Column, order: int, kind: str) -> Column:
    return F.struct(x["start"].alias("start"), F.lit(order).alias("order"), F.lit(kind).alias("kind"),
                    x["end"].alias("end"))


def tail(z: Column) -> Column:
    """Chance of a normal value beyond z (z at least 0), to about two digits."""
    return 0.5 * F.exp(-0.717 * z - 0.416 * z * z)


def randomness(key: Column) -> Column:
    """P-value of a key under randomness: the least of three tests, corrected for three."""
    plain = F.translate(key, "_-", "/+")
    lower = F.lower(plain)
    alphabet = (F.when(lower.rlike("^[0-9a-f]+$"), HEX).when(plain.rlike("^[A-Z2-7]+$"), BASE32).otherwise(BASE64))
    written = F.when(alphabet == HEX, lower).otherwise(plain)

    def tested(own: Column, letters: Column) -> Column:
        n, size = F.length(own).cast("double"), F.length(letters)
        counts = F.transform(F.split(letters, ""), lambda c: n - F.length(F.replace(own, c, F.lit(""))))
        squares = F.aggregate(counts, F.lit(0.0), lambda total, c: total + c * c)
        spread = 2 / (9 * (size - 1.0))
        uneven = (F.pow((size * squares / n - n) / (size - 1), F.lit(1 / 3)) - (1 - spread)) / F.sqrt(spread)
        values = F.transform(F.split(own, ""), lambda c: F.instr(letters, c) - (size + 1) / 2.0)
        return let(values, lambda v: combined(v, n, uneven))

    def combined(v: Column, n: Column, uneven: Column) -> Column:
        total = lambda x: F.aggregate(x, F.lit(0.0), lambda a, b: a + b)
        after = F.slice(v, F.lit(2), F.size(v) - 1)
        pairs = F.zip_with(F.slice(v, F.lit(1), F.size(v) - 1), after, lambda a, b: F.struct(a.alias("a"), b.alias("b")))
        high = total(F.transform(v, lambda x: (x > 0).cast("double")))
        runs = 1 + total(F.transform(pairs, lambda p: ((p["a"] > 0) != (p["b"] > 0)).cast("double")))
        expected = 1 + 2 * high * (n - high) / n
        deviation = F.sqrt(F.greatest((expected - 1) * (expected - 2) / (n - 1), F.lit(0.01)))
        mean = total(v) / n
        variance = total(F.transform(v, lambda x: (x - mean) * (x - mean)))
        serial = total(F.transform(pairs, lambda p: (p["a"] - mean) * (p["b"] - mean))) / F.greatest(variance, F.lit(0.01))
        chances = [tail(F.greatest(uneven, F.lit(0.0))), 2 * tail(F.abs(runs - expected) / deviation),
                   2 * tail(F.abs(serial + 1 / n) * F.sqrt(n))]
        return F.least(3 * F.least(*chances), F.lit(1.0))

    return let(written, lambda own: let(alphabet, lambda letters: tested(own, letters)))


def possible_keys(text: Column) -> Column:
    """Long runs and parts with letters, each with its p-value and class of length."""
    found = F.array_distinct(F.concat(*(matches(text, pattern) for pattern in RANDOM)))
    return F.transform(F.filter(found, lambda x: x["match"].rlike("[A-Za-z]")), lambda x: F.struct(
        x["start"].alias("start"), x["end"].alias("end"),
        F.floor(F.log2(F.length(x["match"]))).cast("int").alias("length"),
        F.floor(-STEPS * F.log10(F.greatest(randomness(x["match"]), F.lit(1e-30)))).cast("int").alias("step")))


def outermost(keys: Column) -> Column:
    """Spans of the keys that lie in no other; keys overlap only if one holds the other."""
    ordered = F.array_sort(F.transform(keys, lambda x: F.struct(x["start"].alias("start"), (-x["end"]).alias("back"))))
    start = F.struct(F.lit(0).alias("end"), F.array().cast("array<struct<start: int, end: int>>").alias("found"))

    def add(seen: Column, x: Column) -> Column:
        own = F.struct(x["start"].alias("start"), (-x["back"]).alias("end"))
        longer = F.struct(own["end"].alias("end"), F.concat(seen["found"], F.array(own)).alias("found"))
        return F.when(own["end"] > seen["end"], longer).otherwise(seen)

    return F.aggregate(ordered, start, add, lambda seen: seen["found"])


def rejection_steps(keys: DataFrame) -> DataFrame:
    """For each class of length the least step of p-values at which randomness is rejected.
    Counts by class and step are a table of at most a few thousand rows."""
    counts = keys.groupBy("length", "step").count()
    by_length = Window.partitionBy("length")
    rejected = F.sum("count").over(by_length.orderBy(F.desc("step")))
    bound = FALSE_REJECTIONS * rejected / F.sum("count").over(by_length)
    return (counts.withColumn("passes", F.pow(F.lit(10.0), -F.col("step") / STEPS) <= bound)
            .groupBy("length").agg(F.min(F.when(F.col("passes"), F.col("step"))).alias("limit")))


def find_secrets(docs: DataFrame, keep: list[str], text: str = "text", spans: str = "spans") -> DataFrame:
    """The columns to keep, and the spans of known forms and of random keys (start, kind,
    end, in order)."""
    whole = F.coalesce(F.col(text), F.lit(""))
    found = stored(docs.select(F.struct(*keep).alias("row"), known_spans(whole).alias("known"),
                               possible_keys(whole).alias("keys")), "secrets")
    # at most one row for each of 31 classes of length
    limits = {row["length"]: row["limit"] for row in rejection_steps(found.select(F.inline("keys"))).collect()}
    limit = F.array(*(F.lit(limits.get(k)).cast("int") for k in range(32)))
    random = F.filter("keys", lambda x: F.coalesce(x["step"] < F.get(limit, x["length"]), F.lit(True)))
    random = F.transform(outermost(random), lambda x: span(x, len(KINDS), "random"))
    return found.select(*(F.col("row")[c].alias(c) for c in keep if c != spans),
                        F.array_sort(F.concat("known", random)).alias(spans))


def as_text(spans: Column | str) -> Column:
    """Spans as kind:start:end, comma-joined."""
    return F.array_join(F.transform(spans, lambda s: F.concat_ws(":", s["kind"], s["start"], s["end"])), ",")
