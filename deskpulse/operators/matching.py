"""Finished tickets worded most like each active one, whatever their issue code.

Tickets are compared by the Jaccard similarity of their words. Most words of a ticket are
those of its kind of problem, so an index over them would pair every ticket with all others
of its kind. Words are therefore split by how many finished tickets have them:

- tickets that share a rare word are paired through an index of those words, whose lists
  are short;
- for all others only common words count. Tickets with the same common words and the same
  number of words are alike to anyone else, so they form one group, and five members of each
  are enough. Groups are matched by an index with prefix filtering, at a high threshold
  first and lower ones only for those with fewer than five matches.

Both ways are exact, so the result is that of a full comparison.
"""

from __future__ import annotations

from functools import reduce

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from deskpulse.functions import vocab as V
from deskpulse.sources.tables import Tables, written

col = F.col

#: Finished tickets with a word, up to which it is rare.
RARE = 200
#: Percent of similarity at which groups are matched, one after the other.
THRESHOLDS = (60, 30, 0)
WORD = r"[\p{L}\p{Nd}]+"


def ticket_words() -> Column:
    """The different words of subject and description, in lower case."""
    found = F.regexp_extract_all(F.concat_ws(" ", "subject", "description"), F.lit(WORD), F.lit(0))
    return F.array_distinct(F.transform(found, F.lower))


def similarity(common: Column, n: Column, m: Column) -> Column:
    return common / (n + m - common)


def spread(df: DataFrame, key: str) -> DataFrame:
    """The rows over as many tasks as shuffles have at most. Groups take few bytes, but each
    meets many others, so that tasks of a certain size would leave the work to one."""
    return df.repartition(int(df.sparkSession.conf.get("spark.sql.shuffle.partitions")), key)


def match_groups(sources: DataFrame, targets: DataFrame, top: int) -> DataFrame:
    """The best `top` members of `targets` for each group of `sources` (`group`, `n`, `words`
    from the rarest on) by their common words alone: `group`, `ticket_id`, `similarity`."""
    found = []
    targets = written(spread(targets, "group"), "target-groups")
    for percent in THRESHOLDS:
        # two sets with k common words share one of the first size - k + 1 words of each
        needed = F.greatest(F.lit(1), F.floor((percent * col("n") + 99) / 100))
        prefix = F.explode(F.slice("words", F.lit(1), F.greatest(F.lit(0), F.size("words") - needed + 1).cast("int"))).alias("word")
        pairs = (spread(sources, "group").select(col("group").alias("source"), prefix).join(targets.select(col("group").alias("target"), prefix), "word")
                 .select("source", "target").distinct())
        common = F.size(F.array_intersect("s.words", "t.words"))
        pairs = (spread(pairs, "source").join(sources.alias("s"), col("source") == col("s.group")).join(targets.alias("t"), col("target") == col("t.group"))
                 .select("source", "t.members", similarity(common, col("s.n"), col("t.n")).alias("similarity"))
                 .filter(100 * col("similarity") >= percent))
        pairs = written(pairs, "word-groups")
        found.append(pairs)
        full = pairs.groupBy("source").agg(F.sum(F.size("members")).alias("members")).filter(col("members") >= top)
        sources = sources.join(full, col("group") == col("source"), "left_anti")
    best = Window.partitionBy("source").orderBy(col("similarity").desc())
    return (reduce(DataFrame.union, found).select("source", F.explode("members").alias("ticket_id"), "similarity").distinct()
            .withColumn("rank", F.row_number().over(best)).filter(col("rank") <= top)
            .select(col("source").alias("group"), "ticket_id", "similarity"))


def match_tickets_by_text(t: Tables, top: int = 5) -> DataFrame:
    """For each active ticket the `top` finished ones with the most similar words, ranked."""
    tickets = t.tickets_once(V.is_active() | V.is_resolved(), columns=["status", "subject", "description"])
    words = tickets.select("ticket_id", V.is_active().alias("active"), ticket_words().alias("words"))
    uses = written(words.select("ticket_id", "active", F.size("words").alias("n"), F.explode("words").alias("word")), "ticket-words")
    spread = uses.filter(~col("active")).groupBy("word").agg(F.count(F.lit(1)).alias("tickets"))
    uses = written(uses.join(spread, "word"), "word-uses")
    common = F.array_sort(F.collect_list(F.when(col("tickets") > RARE, F.struct("tickets", "word"))))["word"]
    texts = written(uses.groupBy("ticket_id", "active", "n").agg(common.alias("words")), "common-words")
    groups = written(texts.select("active", "n", "words").distinct().withColumn("group", F.monotonically_increasing_id()), "groups")
    texts = written(texts.join(groups, ["active", "n", "words"]), "worded-tickets")

    first = Window.partitionBy("group").orderBy("ticket_id")
    members = (texts.filter(~col("active")).select("group", "ticket_id").withColumn("rank", F.row_number().over(first))
               .filter(col("rank") <= top).groupBy("group").agg(F.collect_list("ticket_id").alias("members")))
    by_group = match_groups(groups.filter("active"), groups.filter(~col("active")).join(members, "group"), top)
    alike = texts.filter("active").select(col("ticket_id").alias("source"), "group").join(by_group, "group").select(
        "source", "ticket_id", "similarity")

    rare = uses.filter(col("tickets") <= RARE)
    pairs = (rare.filter("active").select(col("ticket_id").alias("source"), "word")
             .join(rare.filter(~col("active")).select("ticket_id", "word"), "word")
             .groupBy("source", "ticket_id").agg(F.count(F.lit(1)).alias("shared")))
    pairs = (pairs.join(texts.select(col("ticket_id").alias("source"), col("n").alias("m"), col("words").alias("own")), "source")
             .join(texts.select("ticket_id", "n", "words"), "ticket_id"))
    shared = col("shared") + F.size(F.array_intersect("own", "words"))
    linked = pairs.select("source", "ticket_id", similarity(shared, col("m"), col("n")).alias("similarity"))

    order = Window.partitionBy("source").orderBy(col("similarity").desc(), "ticket_id")
    return (alike.union(linked).groupBy("source", "ticket_id").agg(F.max("similarity").alias("similarity"))
            .withColumn("rank", F.row_number().over(order)).filter(col("rank") <= top)
            .select(col("source").alias("ticket_id"), "rank", col("ticket_id").alias("similar_ticket_id"), "similarity"))
