"""Connected components of similar sets from candidate buckets, using only DataFrame operations.

The result is identical to verifying every pair in every bucket. Pairs that are already connected
cannot change it, so skipping them keeps the cost linear for large clusters of near-duplicates:

1. Each entry is compared with the pivot (most central entry) of a few of its buckets. This
   connects most of a cluster.
2. Entries outside their bucket's largest component are compared with those of other components.
   Parity sketches prune dissimilar pairs inside the join, with no false negatives.

Buckets contain *groups* of sets that share all their buckets. A group is identified by its smallest
id. A *part* is the subset of a group's members that belong to one component.
"""

from __future__ import annotations

from collections.abc import Callable
from dataclasses import dataclass
from fractions import Fraction

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from larder.functions.sql import assign, named_columns
from larder.llm.components import connected_components
from larder.runtime import default_settings, delete_staged, stage

SKETCH_BITS = 2048
PIVOTS_TRIED = 8
ENTRIES_PER_LANE = 256
REMEMBERED_BUCKETS = 8
# For aggregations with one key lookup per shingle, where all keys should fit in the fast hash map.
LARGE_FAST_MAP = {"spark.sql.codegen.aggregate.fastHashMap.capacityBit": "20"}

_WORDS = [f"w{word}" for word in range(SKETCH_BITS // 64)]


@dataclass(frozen=True)
class SetTable:
    """Rows of `id`, `group` and `content`, with a SQL builder for the content's set `elements`."""

    rows: DataFrame
    elements: Callable[[str], str] = str


def threshold_to_fraction(similarity: float) -> Fraction:
    """Convert a threshold to a fraction, so boundary cases use exact integer arithmetic."""
    if not 0 < similarity <= 1:
        raise ValueError(
            f"The similarity must be above 0 and at most 1, not {similarity}"
        )
    return Fraction(similarity).limit_denominator(10_000)


def find_similar_components(
    groups: DataFrame,
    sets: SetTable,
    share: Fraction,
    may_link: str = "true",
    crowd: int | None = None,
) -> DataFrame:
    """Return the `id` and component `root` of sets linked by Jaccard similarity >= `share`.

    Each `group` has a `members` count, a `centrality`, and its `buckets` in a globally consistent
    order. A posting is such a row with one `bucket` and that bucket's index, `turn`. `may_link` is
    a SQL predicate on two postings `a` and `b` in the same bucket. If it holds, it must also hold
    in their earlier common buckets, and for one of the two paired with itself.

    `crowd` is only for single-set groups where any pair may link. If more than `crowd` sets are
    outside a bucket's largest component, that bucket's sets are paired by their rarest elements
    instead (prefix filtering). This needs fewer comparisons and finds every link among them.
    The smallest id in each component has no output row.
    """
    member_leader_pairs = sets.rows.where("id != group").select("id", "group")
    roots = connected_components(
        _verified(
            _pair_with_pivots(groups, may_link).union(member_leader_pairs), sets, share
        )
    )

    unresolved = stage(
        _find_unresolved_buckets(
            _split_groups_by_component(groups, sets, roots), may_link
        )
    )
    if crowd and not unresolved.where(f"strays > {crowd}").isEmpty():
        roots, unresolved = _split_oversized_buckets(
            groups, sets, roots, unresolved, share, crowd
        )
        may_link = positional_filter(share)
    if unresolved.isEmpty():
        return roots
    candidate_sets = stage(
        _filter_by_posting_groups(_attach_roots(sets, roots), unresolved)
    )
    with default_settings(groups.sparkSession, LARGE_FAST_MAP):
        sketches = stage(_build_parity_sketches(candidate_sets, sets.elements))
    cross_component_pairs = _pairs_across(
        unresolved, sketches, f"{may_link} AND {_sketch_filter(share)}"
    )
    new_edges = _verified(
        _expand_member_pairs(cross_component_pairs, candidate_sets),
        SetTable(candidate_sets, sets.elements),
        share,
    )
    if new_edges.isEmpty():
        return roots
    return connected_components(new_edges.union(roots))


def build_prefixes(sets: DataFrame, share: Fraction) -> DataFrame:
    """Return each set's `size`, its count of `shared` shingles, and its prefix as `buckets`.

    Shingles are ordered rarest first. Those unique to one set count toward the prefix length but
    are omitted. Sets that differ only in unique shingles therefore have equal prefixes, and a set
    with too many unique shingles has no prefix.
    """
    shingles = sets.selectExpr(
        "id", "bigint(size(content)) AS size", "content"
    ).selectExpr("id", "size", "explode(content) AS shingle")
    frequencies = (
        shingles.groupBy("shingle")
        .agg(*named_columns(holders="count(*)"))
        .where("holders > 1")
    )
    ranked = assign(
        shingles.join(stage(frequencies), "shingle"),
        rest="bigint(row_number() OVER (PARTITION BY id ORDER BY holders DESC, shingle DESC))",
    )
    prefix_shingles = ranked.where(
        f"{share.denominator} * rest >= {share.numerator} * size"
    )
    return prefix_shingles.groupBy("id", "size").agg(
        *named_columns(
            shared="max(rest)",
            holders="sum(holders)",
            buckets="sort_array(collect_list(struct(rest, shingle)), false).shingle",
        )
    )


def positional_filter(share: Fraction) -> str:
    """Build a prefix predicate that bounds overlap by the shingles from the first common one on."""
    numerator = share.numerator
    denominator = share.denominator
    max_overlap = "least(a.shared - a.turn, b.shared - b.turn)"
    return (
        f"{numerator + denominator} * {max_overlap} >= {numerator} * (a.size + b.size)"
    )


def _attach_roots(sets: SetTable, roots: DataFrame) -> DataFrame:
    return assign(sets.rows.join(roots, "id", "left"), root="coalesce(root, id)")


def _split_groups_by_component(
    groups: DataFrame, sets: SetTable, roots: DataFrame
) -> DataFrame:
    return stage(
        groups.join(
            _attach_roots(sets, roots).select("group", "root").distinct(), "group"
        )
    )


def _filter_by_posting_groups(rows: DataFrame, postings: DataFrame) -> DataFrame:
    return rows.join(postings.select("group").distinct(), "group", "left_semi")


def _build_postings(groups: DataFrame) -> DataFrame:
    """Explode groups to one row per bucket. `tried` marks rows to compare with the bucket's pivot."""
    with_stride = assign(groups, spacing=f"ceil(size(buckets) / {PIVOTS_TRIED})")
    postings = with_stride.selectExpr(
        "* EXCEPT (buckets)", "posexplode(buckets) AS (turn, bucket)"
    )
    return assign(postings, tried="turn % spacing = 0").drop("spacing")


def _pair_with_pivots(groups: DataFrame, may_link: str) -> DataFrame:
    """Pair each group `a` with the pivot `b` (most central group) of each of its sampled buckets."""
    postings = _build_postings(groups).selectExpr("bucket", "struct(*) AS a")
    pivots = postings.groupBy("bucket").agg(
        *named_columns(b="max_by(a, (a.centrality, a.group))", groups="count(*)")
    )
    pivot_pairs = postings.where("a.tried").join(
        stage(pivots.where("groups > 1")), "bucket"
    )
    return pivot_pairs.where(f"a.group != b.group AND {may_link}").selectExpr(
        "a.group a", "b.group b"
    )


def _verified(pairs: DataFrame, sets: SetTable, share: Fraction) -> DataFrame:
    """Return the pairs `a`, `b` whose exact Jaccard similarity is at least `share`."""
    candidates = pairs.selectExpr("least(a, b) AS a", "greatest(a, b) AS b").distinct()
    for side in "ba":
        candidates = candidates.join(
            sets.rows.selectExpr(f"id AS {side}", f"content AS of_{side}"), side
        )
    elements = assign(candidates, x=sets.elements("of_a"), y=sets.elements("of_b"))
    counts = named_columns(
        common="size(x) - size(array_except(x, y))", total="0L + size(x) + size(y)"
    )
    # Stage before filtering, or Spark would inline the expressions and build each set twice.
    sizes = stage(elements.select("a", "b", *counts))
    is_similar = (
        f"{share.denominator}L * common >= {share.numerator}L * (total - common)"
    )
    return sizes.where(is_similar).select("a", "b")


def _find_unresolved_buckets(parts: DataFrame, may_link: str) -> DataFrame:
    """Return the parts' postings in buckets where sets from different components may still link.

    `leads` marks postings that satisfy `may_link` with themselves; every link has at least one.
    """
    self_pairs = _build_postings(parts.drop("centrality")).selectExpr(
        "struct(*) AS a", "struct(*) AS b"
    )
    postings = self_pairs.selectExpr("a.*", f"{may_link} AS leads")
    buckets = (
        postings.groupBy("bucket", "root")
        .agg(
            *named_columns(
                parts="count(*)",
                leads="count_if(leads)",
                met="every(tried AND members = 1)",
            )
        )
        .groupBy("bucket")
        .agg(
            *named_columns(
                is_open="count(*) > 1 AND sum(leads) > 0 AND NOT (sum(parts) = 2 AND every(met))",
                is_mixed="sum(leads) < sum(parts)",
                largest="max_by(root, (parts, root))",
                crowd="sum(parts)",
                strays="sum(parts) - max(parts)",
            )
        )
    )
    unresolved_buckets = stage(buckets.where("is_open").drop("is_open"))
    return postings.drop("tried", "members").join(unresolved_buckets, "bucket")


def _split_oversized_buckets(
    groups: DataFrame,
    sets: SetTable,
    roots: DataFrame,
    unresolved: DataFrame,
    share: Fraction,
    crowd: int,
) -> tuple[DataFrame, DataFrame]:
    """Re-bucket the sets in oversized buckets by prefix, and return the new roots and postings.

    The sets are first compared with the pivots of their new buckets, which connects large clusters.
    """
    oversized_bucket_sets = _filter_by_posting_groups(
        sets.rows, unresolved.where(f"strays > {crowd}")
    ).repartition("id")
    element_sets = stage(
        oversized_bucket_sets.select(
            "id", *named_columns(content=sets.elements("content"))
        )
    )
    prefixes = stage(
        build_prefixes(element_sets, share).selectExpr(
            "id AS group",
            "1L AS members",
            "holders AS centrality",
            "size",
            "shared",
            "buckets",
        )
    )
    delete_staged(element_sets)
    may_link = positional_filter(share)
    roots = connected_components(
        _verified(_pair_with_pivots(prefixes, may_link), sets, share).union(roots)
    )
    remaining_postings = _find_unresolved_buckets(
        _split_groups_by_component(
            _filter_by_posting_groups(groups, unresolved), sets, roots
        ),
        "true",
    )
    # Sentinels sort the other buckets before any prefix and let their pairs pass the positional filter.
    small_bucket_postings = assign(
        remaining_postings.where(f"strays <= {crowd}"),
        turn="-1",
        shared="-1L",
        size="0L",
    )
    prefix_postings = _find_unresolved_buckets(
        _split_groups_by_component(prefixes, sets, roots), may_link
    )
    return roots, stage(small_bucket_postings.unionByName(prefix_postings))


def _build_parity_sketches(
    sets_with_roots: DataFrame, elements: Callable[[str], str]
) -> DataFrame:
    """Build a parity sketch per part. `unsure` counts the bits on which its members disagree.

    Each element flips one bit, so the Hamming distance between two sets' sketches is a lower bound
    on the size of their symmetric difference.
    """
    element_sets = assign(
        sets_with_roots.repartition("id"), content=elements("content")
    )
    # A plain explode would make Spark build each set again, to test whether it is empty.
    exploded = element_sets.selectExpr(
        "id", "group", "root", "explode_outer(content) AS element"
    )
    by_word = exploded.groupBy(
        "id",
        "group",
        "root",
        *named_columns(word=f"pmod(element >> 40, {len(_WORDS)})"),
    )
    parities = by_word.agg(
        *named_columns(size="count(*)", bits="bit_xor(1L << int((element >> 32) & 63))")
    )
    word_exprs = {
        name: f"bit_or(IF(word = {w}, bits, 0L))" for w, name in enumerate(_WORDS)
    }
    set_sketches = parities.groupBy("id", "group", "root").agg(
        *named_columns(size="sum(size)", **word_exprs)
    )
    return set_sketches.groupBy("group", "root").agg(
        *named_columns(
            fewest="min(size)",
            most="max(size)",
            unsure=" + ".join(f"bit_count(bit_and({w}) ^ bit_or({w}))" for w in _WORDS),
            **{w: f"bit_and({w})" for w in _WORDS},
        )
    )


def _sketch_filter(share: Fraction) -> str:
    numerator = share.numerator
    denominator = share.denominator
    min_distance = (
        " + ".join(f"bit_count(a.{w} ^ b.{w})" for w in _WORDS)
        + " - a.unsure - b.unsure"
    )
    return (
        f"{denominator} * least(a.most, b.most) >= {numerator} * greatest(a.fewest, b.fewest) "
        f"AND {denominator + numerator} * ({min_distance}) <= {denominator - numerator} * (a.most + b.most)"
    )


def _pairs_across(postings: DataFrame, sketches: DataFrame, may_link: str) -> DataFrame:
    """Pair parts from different components in the first bucket they share.

    Large buckets are salted by `lane`, and two postings join only if at least one has `leads` set.
    """
    preceding_window = f"ORDER BY turn, bucket ROWS BETWEEN {REMEMBERED_BUCKETS} PRECEDING AND 1 PRECEDING"
    earlier_buckets = (
        f"collect_list(bucket) OVER (PARTITION BY group, root {preceding_window})"
    )
    parts = assign(
        postings, earlier=earlier_buckets, lanes=f"ceil(crowd / {ENTRIES_PER_LANE})"
    )
    # Without null checks, the generated join code stays small enough for the JVM to compile.
    parts = stage(parts.join(sketches, ["group", "root"])).fillna(0, _WORDS)
    # Postings with `leads` set get non-negative salts; the others get negative salts.
    replicated = parts.where("root != largest").selectExpr(
        "*", "explode(sequence(IF(leads AND is_mixed, -lanes, 0L), lanes - 1)) AS lane"
    )
    salted = assign(
        parts, lane="pmod(xxhash64(group, root), lanes) - IF(leads, 0L, lanes)"
    )
    bucket_condition = "a.bucket = b.bucket AND a.lane = b.lane AND (b.root = b.largest OR a.root < b.root)"
    join_condition = f"{bucket_condition} AND {may_link} AND NOT arrays_overlap(a.earlier, b.earlier)"
    pairs = replicated.alias("a").join(salted.alias("b"), F.expr(join_condition))
    output_columns = [
        f"{side}.{column} AS {column}_{side}"
        for side in "ab"
        for column in ("group", "root")
    ]
    return pairs.selectExpr(*output_columns).distinct()


def _expand_member_pairs(pairs: DataFrame, sets_with_roots: DataFrame) -> DataFrame:
    """Expand each pair of parts into all pairs of their member ids."""
    for side in "ab":
        join_keys = [f"group_{side}", f"root_{side}"]
        pairs = pairs.join(
            sets_with_roots.select("group", "root", "id").toDF(*join_keys, side),
            join_keys,
        )
    return pairs.select("a", "b")
