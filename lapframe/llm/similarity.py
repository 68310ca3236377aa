"""From band keys to classes of similar texts, without comparing all pairs of a bucket.

The classes are exactly those that comparing every two texts of every bucket would give. They take two steps:

1. Every text is compared with the most central text of each of its buckets. This joins a group of near copies of
   any size with about one comparison per member.
2. Where a bucket still holds several classes, its texts outside the largest class meet those of other classes.
   If two texts lack the shares ``p`` and ``q`` of each other's shingles, their similarity is at most
   ``1 / (1 + p / (1 - p) + q / (1 - q))``. Two lower bounds on these shares spare most comparisons and lose no link:
   the difference of two small bitmaps, which is tested in a meeting before any text is fetched, and, in a crowded
   bucket, what a text has to itself, which removes the members of a template or a much-quoted passage beforehand.

Large buckets and classes pass only through joins and partial aggregates, so none has to fit in one task.
"""

from collections.abc import Callable
from dataclasses import dataclass

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    array_distinct,
    ceil,
    coalesce,
    col,
    count,
    count_if,
    explode,
    expr,
    greatest,
    isnotnull,
    lit,
    pmod,
    struct,
    when,
    xxhash64,
)

from lapframe.llm.components import connected_components, map_to_components
from lapframe.llm.corpus import stage, unchecked_arithmetic
from lapframe.operators.joins import lookup_join, semi_join, anti_join

# A bucket is crowded if it has more members than this, or if their bitmaps leave more pairs than there are members.
SMALL_BUCKET = 1_024

# A bucket is counted across tasks if it holds this many probes, which are one node in PROBE_STEP.
LARGE_BUCKET_PROBES = 8
PROBE_STEP = 128

SLICE_MEMBERS = 2_048
BITMAP_WORDS = 32
ROUNDING = 1e-9


@dataclass(frozen=True)
class SimilarityMeasure:
    """A Jaccard-like similarity and the ``threshold`` from which it links two texts.

    ``compare`` turns ``left, right, left_text, right_text`` into ``left, right, similarity``. ``shingles`` turns
    ``node, component, text`` into one row of ``node, component, shingle, share`` per distinct shingle hash.
    """

    threshold: float
    compare: Callable[[DataFrame], DataFrame]
    shingles: Callable[[DataFrame], DataFrame]

    def __post_init__(self) -> None:
        if not 0 < self.threshold <= 1:
            raise ValueError("threshold must be above 0 and at most 1")


def find_shared_buckets(sketches: DataFrame) -> DataFrame:
    """The ``bucket``, ``node`` and bucket ``size`` of every membership but the lone ones.

    ``sketches`` is a stored table with one row per distinct text: a unique ``node`` number and its ``bands``, a list
    of keys. All memberships are counted exactly, in one shuffle; the probes decide only in which task.
    """
    memberships = sketches.select(explode("bands").alias("bucket"), "node")
    probes = memberships.filter(pmod(xxhash64("node"), lit(PROBE_STEP)) == 0)
    large = stage(
        probes.groupBy("bucket")
        .agg(count("*").alias("probes"))
        .filter(f"probes >= {LARGE_BUCKET_PROBES}")
    )

    # A window over one number is sorted by radix. Members of large buckets are scattered over it and left uncounted.
    in_large = isnotnull("probes")
    scattered = when(in_large, xxhash64("bucket", "node")).otherwise(col("bucket"))
    size = count_if(~in_large).over(Window.partitionBy(scattered))
    counted = lookup_join(memberships, large, ["bucket"]).withColumn("size", size)
    shared = stage(counted.filter(in_large | (col("size") > 1)))
    totals = shared.filter(in_large).groupBy("bucket").agg(count("*").alias("total"))
    return stage(
        lookup_join(shared, totals, ["bucket"]).selectExpr(
            "bucket", "node", "coalesce(total, size) AS size"
        )
    )


def cluster_by_similarity(
    members: DataFrame, texts: DataFrame, measure: SimilarityMeasure
) -> DataFrame:
    """The ``component`` of each ``node`` that is linked to another. A node that is not listed is a class of its own.

    ``members`` comes from ``shared_buckets``. ``texts`` gives each of its nodes a ``text``, once or more often.
    """
    if members.isEmpty():
        return members.select("node", col("node").alias("component"))
    nodes = stage(members.groupBy("node").agg(F.sum("size").alias("centrality")))
    texts = stage(texts.select("node", "text").distinct())

    most_central = F.max(struct("centrality", "node"))["node"].alias("pivot")
    pivots = lookup_join(members, nodes, ["node"]).groupBy("bucket").agg(most_central)
    others = stage(
        lookup_join(members, pivots, ["bucket"]).filter(col("node") != col("pivot"))
    )
    stars = others.select(col("pivot").alias("left"), col("node").alias("right"))
    components = connected_components(_verify_pairs(stars, texts, measure))

    unsettled = _find_mixed_buckets(others.filter(col("size") > 2), components)
    if unsettled.isEmpty():
        return components
    links = _verify_pairs(
        _find_cross_cluster_pairs(unsettled, texts, measure), texts, measure
    )
    mergers = connected_components(
        map_to_components(
            map_to_components(links, "left", components), "right", components
        )
    )
    return map_to_components(
        _with_component(nodes.select("node"), components), "component", mergers
    )


def _verify_pairs(
    pairs: DataFrame, texts: DataFrame, measure: SimilarityMeasure
) -> DataFrame:
    pairs = pairs.distinct()
    for end in ("right", "left"):
        pairs = lookup_join(
            pairs,
            texts.select(col("node").alias(end), col("text").alias(f"{end}_text")),
            [end],
        )
    compared = stage(measure.compare(pairs))
    return compared.filter(col("similarity") >= measure.threshold - ROUNDING).select(
        "left", "right"
    )


def _with_component(rows: DataFrame, components: DataFrame) -> DataFrame:
    return map_to_components(
        rows.withColumn("component", col("node")), "component", components
    )


def _find_mixed_buckets(members: DataFrame, components: DataFrame) -> DataFrame:
    """The members of buckets with several ``classes``: their ``component``, the bucket's ``size`` and ``majority``."""
    classed = _with_component(members.select("bucket", "node"), components)
    buckets = (
        classed.groupBy("bucket", "component")
        .agg(count("*").alias("size"))
        .groupBy("bucket")
        .agg(
            count("*").alias("classes"),
            F.sum("size").alias("size"),
            F.max(struct("size", "component"))["component"].alias("majority"),
        )
    )
    return stage(
        lookup_join(classed, buckets.filter(col("classes") > 1), ["bucket"], "inner")
    )


def _find_cross_cluster_pairs(
    unsettled: DataFrame, texts: DataFrame, measure: SimilarityMeasure
) -> DataFrame:
    """The pairs of a bucket that lie in different classes and that no bound rules out."""
    room = 1 / measure.threshold - 1 + ROUNDING
    bitmaps = stage(_build_bitmaps(_get_member_shingles(unsettled, texts, measure)))
    small = lookup_join(
        unsettled.filter(col("size") <= SMALL_BUCKET), bitmaps, ["node"], "inner"
    )
    pairs = stage(_join_candidate_pairs(small, small, ["bucket"], room))

    # Own shares take a shuffle of every shingle, which pays only where bitmaps are too slow or rule out too little.
    undecided = (
        pairs.groupBy("bucket", "size").count().filter(col("count") > col("size"))
    )
    large = unsettled.filter(col("size") > SMALL_BUCKET)
    crowded = stage(undecided.select("bucket").union(large.select("bucket").distinct()))
    if crowded.isEmpty():
        return pairs.select("left", "right")
    crowds = stage(semi_join(unsettled, crowded, ["bucket"]))
    profiles = _build_profiles(
        semi_join(bitmaps, crowds, ["node"]),
        _get_member_shingles(crowds, texts, measure),
    )
    pairs = anti_join(pairs, crowded, ["bucket"]).unionByName(
        _find_large_bucket_pairs(crowds, profiles, room)
    )
    return pairs.select("left", "right")


def _find_large_bucket_pairs(
    crowds: DataFrame, profiles: DataFrame, room: float
) -> DataFrame:
    """The meetings, in slices, of those members whose own shares leave room for each other."""
    members = lookup_join(
        crowds, profiles.filter(col("odds") <= room), ["node"], "inner"
    )
    members = members.withColumn("slices", ceil(col("size") / SLICE_MEMBERS))

    # A text that takes more than half the room can only be similar to one that takes less.
    is_demanding = col("odds") > room / 2
    askers = members.withColumns(
        {"slice": expr("explode(sequence(0L, slices - 1))"), "demanding": is_demanding}
    )
    suits = when(is_demanding, lit([False])).otherwise(lit([False, True]))
    offers = members.withColumns(
        {"slice": pmod(xxhash64("node"), "slices"), "demanding": explode(suits)}
    )
    return _join_candidate_pairs(
        askers,
        offers,
        ["bucket", "slice", "demanding"],
        room,
        f"asker.odds + offer.odds <= {room}D",
    )


def _join_candidate_pairs(
    askers: DataFrame,
    offers: DataFrame,
    keys: list[str],
    room: float,
    condition: str = "true",
) -> DataFrame:
    """The pairs from different classes whose bitmaps are close enough, each with its ``bucket`` and that one's size."""
    # Words that cannot be null are compared without testing for it in every meeting.
    present = {
        f"word{word}": coalesce(f"word{word}", lit(0)) for word in range(BITMAP_WORDS)
    }
    differing_bits = " + ".join(
        f"bit_count(asker.word{word} ^ offer.word{word})"
        for word in range(BITMAP_WORDS)
    )
    askers = (
        askers.filter(col("component") != col("majority"))
        .withColumns(present)
        .alias("asker")
    )
    meetings = (
        askers.join(offers.withColumns(present).alias("offer"), keys)
        .filter(
            "asker.component != offer.component AND (offer.component = offer.majority OR asker.node < offer.node)"
        )
        .filter(condition)
    )
    # Counts of bits cannot overflow, and checking each addition would cost several times the rest of a meeting.
    with unchecked_arithmetic(meetings):
        least_share = "least(asker.least_share, offer.least_share)"
        close = meetings.filter(
            f"({differing_bits}) * {least_share} <= {2 * room / (2 + room)}D"
        )
    ends = (
        "least(asker.node, offer.node) AS left",
        "greatest(asker.node, offer.node) AS right",
    )
    return close.selectExpr("bucket", "asker.size", *ends)


def _get_member_shingles(
    members: DataFrame, texts: DataFrame, measure: SimilarityMeasure
) -> DataFrame:
    return measure.shingles(
        lookup_join(members.select("node", "component").distinct(), texts, ["node"])
    )


def _build_profiles(bitmaps: DataFrame, shingles: DataFrame) -> DataFrame:
    """Each node's bitmap and the ``odds`` of its own share.

    That share bounds a node's similarity only to texts whose ``shingles`` were counted, so it may be used only in
    buckets of which all members take part.
    """
    share = coalesce("own_share", lit(0.0))
    profiles = bitmaps.join(_own_shares(shingles), "node", "left")
    return stage(
        profiles.withColumn("odds", share / greatest(1 - share, lit(ROUNDING))).drop(
            "own_share"
        )
    )


def _build_bitmaps(shingles: DataFrame) -> DataFrame:
    """Each node's smallest share, and words in which every shingle flips one bit.

    Two bitmaps differ in no more bits than their texts differ in shingles (Sandes et al., "Bitmap filter", 2020).
    """
    flips = expr("bit_xor(shiftleft(1L, int(shingle & 63))) AS bits")
    by_word = shingles.groupBy(
        "node", expr(f"pmod(shiftright(shingle, 6), {BITMAP_WORDS}) AS word")
    )
    words = by_word.agg(flips, F.min("share").alias("share"))
    columns = (
        expr(f"bit_or(if(word = {word}, bits, 0)) AS word{word}")
        for word in range(BITMAP_WORDS)
    )
    return words.groupBy("node").agg(F.min("share").alias("least_share"), *columns)


def _own_shares(shingles: DataFrame) -> DataFrame:
    """A lower bound on each node's share of shingles that no other class has.

    Such a shingle is credited to its first and last node only, which spares a join as large as the shingles.
    """
    holders = shingles.groupBy("shingle").agg(
        (F.min("component") == F.max("component")).alias("one_class"),
        array_distinct(array(F.min("node"), F.max("node"))).alias("nodes"),
        F.min("share").alias("share"),
    )
    credits = holders.filter("one_class").select(
        explode("nodes").alias("node"), "share"
    )
    return credits.groupBy("node").agg(F.sum("share").alias("own_share"))
