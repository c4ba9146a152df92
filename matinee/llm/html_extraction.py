"""Extract the main text of web pages by removing boilerplate shared across pages of the same host."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    ceil,
    col,
    collect_list,
    count,
    explode,
    greatest,
    isnotnull,
    isnull,
    least,
    length,
    lit,
    lower,
    nullif,
    octet_length,
    pmod,
    regexp_extract,
    sequence,
    sort_array,
    struct,
    when,
    xxhash64,
)

from matinee.llm.columns import sanitize_text
from matinee.llm.kernels.markup import replace_html_by_blocks
from matinee.llm.kernels.suffix_array import (
    MAX_SUFFIX_ARRAY_BYTES,
    CANDIDATE_THRESHOLD_RATIO,
    CANDIDATES_SCHEMA,
    REPEATS_SCHEMA,
    TEXTS_SCHEMA,
    BoilerplateRules,
    count_repeats,
    extract_group_main_texts,
    extract_host_main_texts,
    find_repeat_candidates,
)
from matinee.operators.joins import (
    broadcast_if_small,
    salted_lookup_join,
    union_by_name,
)
from matinee.runtime.concurrency import get_target_parallelism
from matinee.runtime.scratch import materialize

PAGES_PER_GROUP = 500

_BYTES_PER_GROUP = 64 << 20
_GROUP_FANOUT = 256
_GROUP_KEYS = ["host", "group"]
_HOST_PATTERN = (
    r"^\s*(?:[A-Za-z][A-Za-z0-9+.-]*:)?//(?:[^/?#@]*@)?(\[[^\]/]*\]|[^/?#:\s]+)"
)


def extract_host(url_col: str = "url") -> Column:
    """Return the lowercased host of a URL, or null if it has none."""
    return nullif(
        lower(regexp_extract(col(url_col).cast("string"), _HOST_PATTERN, 1)), lit("")
    ).alias("host")


def _parse_pages(pages: DataFrame) -> DataFrame:
    parsed = pages.drop("host").mapInArrow(
        replace_html_by_blocks,
        "page_id long, url string, blocks string, rings array<int>",
    )
    return parsed.withColumn("host", extract_host())


def _row_hash() -> Column:
    return xxhash64("page_id", "url", "blocks")


def _extract_small_host_texts(pages: DataFrame, rules: BoilerplateRules) -> DataFrame:
    grouped = pages.withColumn("group", when(isnull("host"), _row_hash())).groupBy(
        _GROUP_KEYS
    )
    return grouped.applyInArrow(
        lambda host_pages: extract_host_main_texts(host_pages, rules), TEXTS_SCHEMA
    )


def _replicate_to_groups(hosts: DataFrame) -> DataFrame:
    """Replicate each host row to its groups with a two-stage explode, so no task writes all copies for a huge host."""
    last_group = col("n_groups") - 1
    group_ranges = hosts.withColumn(
        "relay", explode(sequence(lit(0), last_group, lit(_GROUP_FANOUT)))
    )
    repartitioned = group_ranges.repartition(
        get_target_parallelism(hosts.sparkSession), "host", "relay"
    )
    group_ids = sequence("relay", least(col("relay") + _GROUP_FANOUT - 1, last_group))
    return repartitioned.withColumn("group", explode(group_ids)).drop(
        "relay", "n_groups"
    )


def _find_host_repeats(bucketed: DataFrame, rules: BoilerplateRules) -> DataFrame:
    """Return each host's sorted repeat ``keys``, their exact ``n_pages`` and its distinct page count, ``host_pages``.

    Each distinct text goes into exactly one suffix array, and each array emits candidate repeats. Regardless of its
    size, an array only omits repeats whose page frequency is at most half the threshold in ``rules``. A repeat that
    meets the threshold across the host therefore has a candidate count of at least half the threshold. Filtering at a
    quarter leaves a margin for rounding and still limits the list to about a few hundred pages' worth of words.
    """
    group_digests = bucketed.groupBy(_GROUP_KEYS).applyInArrow(
        lambda pages: pages.select([*_GROUP_KEYS, "digest"]),
        "host string, group long, digest long",
    )
    # Assign each distinct text to a single group so duplicates are counted once.
    digest_owners = group_digests.groupBy("host", "digest").agg(
        F.min("group").alias("group")
    )
    host_sizes = digest_owners.groupBy("host").agg(count("group").alias("host_pages"))

    def sum_page_counts(repeats: DataFrame) -> DataFrame:
        return repeats.groupBy("host", "n_groups", "key").agg(
            F.sum("n_pages").alias("n_pages")
        )

    pages_with_owners = bucketed.groupBy(_GROUP_KEYS).cogroup(
        digest_owners.groupBy(_GROUP_KEYS)
    )
    candidates = pages_with_owners.applyInArrow(
        lambda pages, owned_digests: find_repeat_candidates(
            pages, owned_digests, rules
        ),
        CANDIDATES_SCHEMA,
    )
    candidate_counts = sum_page_counts(candidates.withColumn("key", explode("keys")))
    min_pages = greatest(
        lit(2), CANDIDATE_THRESHOLD_RATIO / 2 * rules.least_share * col("host_pages")
    )
    frequent_candidates = salted_lookup_join(
        candidate_counts, host_sizes, "host"
    ).filter(col("n_pages") >= min_pages)
    candidate_keys = frequent_candidates.groupBy("host", "n_groups").agg(
        sort_array(collect_list("key")).alias("keys")
    )
    pages_with_candidates = bucketed.groupBy(_GROUP_KEYS).cogroup(
        union_by_name([digest_owners, _replicate_to_groups(candidate_keys)]).groupBy(
            _GROUP_KEYS
        )
    )
    counts = pages_with_candidates.applyInArrow(
        lambda pages, lookup: count_repeats(pages, lookup, rules.repeat_tokens),
        REPEATS_SCHEMA,
    )

    repeats = sort_array(collect_list(when(isnotnull("key"), struct("key", "n_pages"))))
    host_pages = F.max(when(isnull("key"), col("n_pages"))).alias("host_pages")
    by_host = sum_page_counts(counts).groupBy("host", "n_groups")
    return by_host.agg(
        repeats["key"].alias("keys"), repeats["n_pages"].alias("n_pages"), host_pages
    )


def _extract_large_host_texts(pages: DataFrame, rules: BoilerplateRules) -> DataFrame:
    """Extract text for large hosts. All steps share one plan and grouping, so pages are parsed and shuffled once."""
    bucketed = pages.withColumns(
        {"group": pmod(_row_hash(), "n_groups"), "digest": xxhash64("blocks")}
    )
    pages_with_repeats = bucketed.groupBy(_GROUP_KEYS).cogroup(
        _replicate_to_groups(_find_host_repeats(bucketed, rules)).groupBy(_GROUP_KEYS)
    )
    return pages_with_repeats.applyInArrow(
        lambda group, host_repeats: extract_group_main_texts(
            group, host_repeats, rules
        ),
        TEXTS_SCHEMA,
    )


def extract_main_text(
    pages: DataFrame,
    rules: BoilerplateRules = BoilerplateRules(),
    group_pages: int = PAGES_PER_GROUP,
) -> DataFrame:
    """Map each ``(page_id, url, html)`` row to ``page_id``, ``url``, main ``text``, ``n_chars`` and ``n_blocks_removed``.

    Elements that the markup identifies as non-content are removed first: scripts, styles, menus, headers, footers,
    sidebars, notices, ads, forms and comments. The words of each host's pages are then concatenated, and a suffix array
    finds long sequences repeated across distinct pages. Blocks covered by those repeats are removed according to
    ``rules``, leaving the unique content. Character references are decoded, whitespace within a block is collapsed, and
    blocks are joined with a blank line. A class or id alone never removes inline text or an article body. A page that
    shares nearly all its text with other pages is treated as a near duplicate and keeps its text.

    Null HTML or HTML without text yields an empty string, and malformed markup is parsed on a best-effort basis. Pages
    with identical text are counted once, so duplicates never cause each other to be removed as boilerplate, and each
    still gets an output row. A page with no host, or the only page of its host, is cleaned using its markup alone.

    A host with more than ``group_pages`` pages, or too much text for one suffix array, is hash partitioned into groups.
    Suffix arrays over its distinct texts produce every candidate repeat that could affect the output, and these are
    counted exactly across the host. The result therefore matches that of a single suffix array, regardless of group
    sizes or duplicates.

    Pages are never truncated, empty input returns no rows, and extra columns are ignored.
    """
    html = sanitize_text("html").alias("html")
    rows = pages.select(
        col("page_id").cast("long"), col("url").cast("string"), html, extract_host()
    )
    n_bytes = F.sum(octet_length("html"))
    n_groups = ceil(
        greatest(count("*") / group_pages, n_bytes / _BYTES_PER_GROUP)
    ).alias("n_groups")
    host_stats = (
        rows.dropna(subset="host")
        .groupBy("host")
        .agg(n_groups, n_bytes.alias("n_bytes"))
    )
    is_large = (col("n_groups") > 1) | (col("n_bytes") > MAX_SUFFIX_ARRAY_BYTES)
    large_hosts = materialize(host_stats.filter(is_large).drop("n_bytes"))
    large_hosts = broadcast_if_small(large_hosts, n_large_hosts := large_hosts.count())

    texts = _extract_small_host_texts(
        _parse_pages(salted_lookup_join(rows, large_hosts, "host", "left_anti")), rules
    )
    if n_large_hosts:
        large_host_pages = salted_lookup_join(
            _parse_pages(salted_lookup_join(rows, large_hosts, "host", "left_semi")),
            large_hosts,
            "host",
        )
        texts = texts.union(_extract_large_host_texts(large_host_pages, rules))
    return texts.select(
        "page_id",
        "url",
        "text",
        length("text").cast("long").alias("n_chars"),
        "n_blocks_removed",
    )
