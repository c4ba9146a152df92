"""Remove boilerplate lines, defined as lines that occur on a large fraction of a site's pages."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    aggregate,
    array,
    array_intersect,
    array_join,
    array_union,
    arrays_zip,
    broadcast,
    btrim,
    call_function,
    coalesce,
    col,
    collect_list,
    collect_set,
    count,
    explode,
    explode_outer,
    expr,
    get,
    inline,
    isnotnull,
    isnull,
    length,
    lit,
    octet_length,
    sequence,
    sort_array,
    split,
    transform,
    when,
    xxhash64,
)

from matinee.functions.once import with_optimizer_barrier
from matinee.llm.columns import sanitize_text, row_struct
from matinee.operators.joins import (
    BROADCAST_ROWS,
    broadcast_if_small,
    salted_lookup_join,
    salts_by_size,
)
from matinee.runtime.scratch import materialize

MAX_SHARE = 0.01
MIN_PAGES = 3

_WHITESPACE_CHARS = " \t\x0b\x0c\r"
_LINE_KEY_COLUMNS = ["site", "line_key"]


def _site_key(host: str) -> Column:
    return coalesce(col(host).cast("string"), lit("")).alias("site")


def _hash_lines(lines: Column | str) -> Column:
    """Hash each line to a 64-bit key, ignoring leading and trailing whitespace. Blank lines map to null."""
    trimmed = transform(lines, lambda line: btrim(line, lit(_WHITESPACE_CHARS)))
    return transform(trimmed, lambda line: when(line != "", xxhash64(line)))


def _sorted_array_contains(key: Column, sorted_array: Column) -> Column:
    """Test membership by binary search, since a linear scan per line would take quadratic time on very long texts."""
    exponents = sequence(length(F.bin(F.size(sorted_array))) - 1, lit(0))

    def advance(index: Column, exponent: Column) -> Column:
        next_index = index + call_function("shiftleft", lit(1), exponent)
        return when(get(sorted_array, next_index) <= key, next_index).otherwise(index)

    is_found = get(sorted_array, aggregate(exponents, lit(-1), advance)) == key
    return (F.size(sorted_array) > 0) & coalesce(is_found, lit(False))


def _deduplicate_pages(documents: DataFrame, host: str) -> DataFrame:
    """Return each site's distinct pages, with non-blank ``lines`` as a sorted array of ``(line_key, size)`` structs."""
    split_pages = documents.select(
        _site_key(host), with_optimizer_barrier(texts=split(sanitize_text(), "\n"))
    )
    sizes = transform(
        "texts", lambda line: octet_length(btrim(line, lit(_WHITESPACE_CHARS)))
    )
    lines = arrays_zip(_hash_lines("texts").alias("line_key"), sizes.alias("size"))
    pages = split_pages.select(
        "site",
        sort_array(F.filter(lines, lambda line: line["size"] > 0)).alias("lines"),
    )
    return materialize(pages.distinct())


def _discount_near_duplicates(frequent_lines: DataFrame, pages: DataFrame) -> DataFrame:
    """Reduce each line's ``n_pages`` so that all pages consisting mostly of frequent lines count as one page."""
    page_size = aggregate(
        "lines.size", lit(0).cast("long"), lambda total, size: total + size
    )
    sized_pages = pages.select(
        "site",
        "lines",
        with_optimizer_barrier(page=xxhash64("lines"), page_size=page_size),
    )
    lines = sized_pages.select("site", "page", "page_size", inline("lines"))
    shared_lines = salted_lookup_join(
        lines,
        broadcast_if_small(frequent_lines.select(_LINE_KEY_COLUMNS)),
        _LINE_KEY_COLUMNS,
        "left_semi",
    )
    by_page = shared_lines.groupBy("site", "page", "page_size")
    page_totals = by_page.agg(
        F.sum("size").alias("shared_size"), collect_set("line_key").alias("keys")
    )
    duplicate_lines = page_totals.filter("2 * shared_size > page_size").select(
        "site", explode("keys").alias("line_key")
    )
    line_counts = frequent_lines.join(
        duplicate_lines.groupBy(_LINE_KEY_COLUMNS).agg(
            (count("*") - 1).alias("n_copies")
        ),
        _LINE_KEY_COLUMNS,
        "left",
    )
    return line_counts.withColumn(
        "n_pages", expr("n_pages - zeroifnull(n_copies)")
    ).drop("n_copies")


def find_boilerplate_lines(
    documents: DataFrame,
    host: str = "source",
    max_share: float = MAX_SHARE,
    min_pages: int = MIN_PAGES,
    count_copies: bool = True,
) -> DataFrame:
    """Find the lines that occur on more than ``max_share`` of a site's pages.

    The result has the columns ``site``, ``line_key``, ``n_pages`` and ``site_pages``. A line at exactly ``max_share``
    is not boilerplate, nor is a line on fewer than ``min_pages`` pages, which protects small sites. A line is counted
    once per page. Every row counts as a page, including duplicate and empty rows, and rows with a null or empty
    ``host`` are grouped into one site. Only keys are shuffled, after map-side partial aggregation.

    If ``count_copies`` is false, a site's rows with the same lines count as one page. So do its near-duplicates,
    defined as pages that would lose more than half their text: a line is removed only if the other pages make it
    frequent, in which case it is removed from all pages. This keeps a heavily duplicated article from being classified
    as boilerplate while still catching the menu above it, which matters when a later deduplication step should retain
    one copy.
    """
    if count_copies:
        pages = documents.select(_site_key(host), "text")
        keys = _hash_lines(split(sanitize_text(), "\n"))
    else:
        pages = _deduplicate_pages(documents, host)
        keys = col("lines.line_key")
    # Add a null sentinel key to each page so that a single aggregation counts both lines and pages.
    occurrences = pages.select(
        "site",
        explode_outer(array_union(keys, expr("array(bigint(NULL))"))).alias("line_key"),
    )
    counts = occurrences.groupBy("site", "line_key").agg(count("*").alias("n_pages"))
    repeated_keys = materialize(counts.filter(col("n_pages") >= min_pages))
    site_totals = repeated_keys.filter(isnull("line_key")).select(
        "site", col("n_pages").alias("site_pages")
    )
    lines = salted_lookup_join(
        repeated_keys.filter(isnotnull("line_key")), site_totals, "site", "inner"
    )
    is_frequent = (col("n_pages") >= min_pages) & (
        col("n_pages") / col("site_pages") > max_share
    )
    if not count_copies:
        lines = _discount_near_duplicates(materialize(lines.filter(is_frequent)), pages)
    return lines.filter(is_frequent)


def remove_lines(
    documents: DataFrame, boilerplate: DataFrame, host: str = "source"
) -> DataFrame:
    """Remove the lines that :func:`find_boilerplate_lines` found for each document's site and add ``n_lines_removed``.

    All other lines are preserved, including blank ones. A text with no boilerplate is returned unchanged, as is a null
    text; a text with every line removed becomes empty. Other columns are passed through, except that an existing
    ``n_lines_removed`` is overwritten. A small boilerplate table is broadcast. Otherwise the pages are shuffled once,
    with large sites salted across multiple tasks.

    Texts are never truncated, and an empty input produces no rows.
    """
    by_site = boilerplate.groupBy("site")
    keys_by_site = materialize(
        by_site.agg(
            collect_list("line_key").alias("listed"), F.max("site_pages").alias("size")
        )
    )
    pages = documents.select(
        row_struct(), _site_key(host), xxhash64(sanitize_text()).alias("digest")
    )
    if (keys_by_site.agg(F.sum(F.size("listed"))).first()[0] or 0) <= BROADCAST_ROWS:
        pages = salted_lookup_join(pages, broadcast(keys_by_site), "site")
    else:
        pages = salted_lookup_join(
            pages,
            keys_by_site.hint("merge"),
            "site",
            hot=salts_by_size(keys_by_site, "site", col("size")),
        )

    split_pages = pages.select(
        "row", "listed", split(sanitize_text("row.text"), "\n").alias("lines")
    )
    hashed_pages = split_pages.withColumn("keys", _hash_lines("lines"))
    matched_keys = sort_array(coalesce(array_intersect("keys", "listed"), array()))
    matched_pages = hashed_pages.select(
        "row", "lines", "keys", with_optimizer_barrier(found=matched_keys)
    )
    retained_lines = F.filter(
        "lines",
        lambda _, index: ~_sorted_array_contains(col("keys")[index], col("found")),
    )
    cleaned_pages = matched_pages.select(
        "row", F.size("lines").alias("n_lines"), retained_lines.alias("staying")
    )
    n_removed = (col("n_lines") - F.size("staying")).cast("long")
    text = when(n_removed > 0, array_join("staying", "\n")).otherwise(col("row.text"))
    row = col("row").withField("text", text).withField("n_lines_removed", n_removed)
    return cleaned_pages.select(row.alias("row")).select("row.*")


def drop_boilerplate_lines(
    documents: DataFrame,
    host: str = "source",
    max_share: float = MAX_SHARE,
    min_pages: int = MIN_PAGES,
    count_copies: bool = True,
) -> DataFrame:
    """Find each site's boilerplate with :func:`find_boilerplate_lines` and remove it with :func:`remove_lines`."""
    return remove_lines(
        documents,
        find_boilerplate_lines(documents, host, max_share, min_pages, count_copies),
        host,
    )
