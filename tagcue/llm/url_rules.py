"""Apply URL allow and block rules with a sweep-line algorithm, using only built-in Spark functions.

With its labels reversed, a domain is a prefix of all its subdomains, and keys that share a prefix form an interval.
These intervals are nested or disjoint, so a sweep in key order only needs a stack of open intervals. The first sweep
finds the rule domains matching each host, and the second finds the longest matching rule path in each domain.
Neither rules nor URLs need to fit in memory, and a rule for an entire top-level domain does not create a hot key.
"""

from collections.abc import Sequence
from string import ascii_lowercase, ascii_uppercase

from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    array_join,
    array_position,
    bit_xor,
    broadcast,
    call_function,
    coalesce,
    col,
    collect_set,
    concat,
    count,
    explode,
    floor,
    getbit,
    inline,
    isnotnull,
    left,
    lit,
    monotonically_increasing_id,
    regexp_extract,
    reverse,
    sort_array,
    split,
    struct,
    transform,
    translate,
    try_element_at,
    when,
)

from tagcue.llm.ordering import max_range_count, range_partition_id
from tagcue.operators.joins import lookup
from tagcue.sources.scratch import Stored, store

ALLOW, BLOCK = "allow", "block"
RULE_SCHEMA = "host string, path string, verdict string"

_HOST_AND_PATH_PATTERN = "://([^/?#]*)([^?#]*)"
# This byte never occurs in UTF-8, so a prefix followed by it sorts after all keys that start with the prefix.
_UPPER_BOUND_SENTINEL = b"\xff"
_BITS_PER_WORD = 64


def create_rule_table(
    spark: SparkSession, rules: Sequence[tuple[str, str, str]]
) -> DataFrame:
    """Create a DataFrame from a short list of `host, path, verdict` tuples. Read long lists from files instead."""
    rule_structs = array(*(struct(*map(lit, rule)) for rule in rules))
    return spark.range(0, 1, numPartitions=1).select(
        inline(rule_structs.cast(f"array<struct<{RULE_SCHEMA}>>"))
    )


def apply_url_rules(
    pages: DataFrame, rules: DataFrame, default: str = ALLOW
) -> DataFrame:
    """Return `page_id, host, path, rule, verdict` for each `page_id, url` row. `rules` must follow `RULE_SCHEMA`.

    The host runs from the first `://` to `/`, `?` or `#`, with A-Z lowercased, and the path from there to `?` or `#`.
    A rule matches its host and all subdomains if its path is a prefix of the URL path. Precedence goes to the longest
    `rule` (host plus path), then the longer host, then block over allow. If no rule matches, `default` applies.

    A null URL, or one without `://`, has an empty host and path and matches no rule. Rows with null or duplicate ids
    are evaluated independently. Rules missing a host or verdict are ignored, and a null rule path matches all paths.
    """
    host, path = (
        regexp_extract(coalesce("url", lit("")), _HOST_AND_PATH_PATTERN, group)
        for group in (1, 2)
    )
    row_id = monotonically_increasing_id().alias("row")
    urls = store(
        pages.select(
            row_id, "page_id", _ascii_lower(host).alias("host"), path.alias("path")
        )
    )
    normalized_rules = _normalize_rules(rules)

    host_keys = urls.rows.select("row", "path", _reverse_host(col("host")).alias("key"))
    domain_matches = with_enclosing_prefixes(
        Stored(host_keys, urls.count), normalized_rules.rows.select("domain").distinct()
    )
    domain_paths = domain_matches.select(
        "row", "path", explode("prefixes").alias("domain")
    )
    domain_paths = store(
        domain_paths.select("row", _domain_path_key("domain", "path").alias("key"))
    )
    path_matches = with_enclosing_prefixes(
        domain_paths, normalized_rules.rows.select("place")
    )
    longest_matches = path_matches.select(
        "row", try_element_at("prefixes", lit(-1)).alias("place")
    ).dropna()

    precedence = struct(F.length("rule"), F.length("domain"), "rule", "verdict")
    best_matches = (
        lookup(longest_matches, normalized_rules, ["place"])
        .groupBy("row")
        .agg(F.max(precedence).alias("winner"))
    )
    verdict = coalesce("winner.verdict", lit(default)).alias("verdict")
    return urls.rows.join(best_matches, "row", "left").select(
        "page_id", "host", "path", "winner.rule", verdict
    )


def with_enclosing_prefixes(table: Stored, prefixes: DataFrame) -> DataFrame:
    """Add the `prefixes` matching each row's `key`, shortest first. Input prefixes and `row` ids must be unique.

    Every open prefix is a prefix of the current key, so the stack is encoded as a bitmask with one bit per length.
    Both endpoints of an interval toggle its bit, which makes the sweep a running XOR. Key ranges are swept in
    parallel, each starting from the stack left by the preceding ranges. Equal keys may span multiple ranges.
    """
    prefix = col(prefixes.columns[0])
    # Safe to collect: the number of distinct lengths is bounded by the length of the longest prefix.
    lengths, prefix_count = prefixes.agg(
        sort_array(collect_set(F.length(prefix))), count("*")
    ).first()
    length_array = lit(lengths).cast("array<int>")
    mask_cols = [
        f"stack_{index}" for index in range(len(lengths) // _BITS_PER_WORD + 1)
    ]

    bit_index = (array_position(length_array, F.length(prefix)) - 1).cast("int")
    mask = call_function("shiftleft", lit(1).cast("bigint"), bit_index % _BITS_PER_WORD)
    toggles = [
        when(floor(bit_index / _BITS_PER_WORD) == index, mask).alias(name)
        for index, name in enumerate(mask_cols)
    ]
    endpoints = array(
        *(
            _sort_key(concat(prefix.cast("binary"), lit(suffix)), lit(-1))
            for suffix in (b"", _UPPER_BOUND_SENTINEL)
        )
    )
    boundaries = prefixes.select(explode(endpoints).alias("position"), *toggles)
    probes = table.rows.withColumn(
        "position", _sort_key(col("key").cast("binary"), col("row"))
    )
    events = probes.unionByName(boundaries, allowMissingColumns=True)
    partition_id = range_partition_id(
        Stored(events, table.count + 2 * prefix_count), col("position")
    )

    events = events.withColumn("part", partition_id).unionByName(
        _compute_initial_stacks(boundaries.withColumn("part", partition_id), mask_cols),
        allowMissingColumns=True,
    )
    running_window = (
        Window.partitionBy("part")
        .orderBy("position")
        .rowsBetween(Window.unboundedPreceding, 0)
    )
    events_with_stack = events.withColumn(
        "stack", array(*(bit_xor(name).over(running_window) for name in mask_cols))
    )
    open_lengths = F.filter(
        length_array,
        lambda _, i: getbit(col("stack")[floor(i / _BITS_PER_WORD)], i % _BITS_PER_WORD)
        == 1,
    )
    matched_prefixes = transform(open_lengths, lambda length: left("key", length))
    return events_with_stack.where(isnotnull("row")).select(
        *table.rows.columns, matched_prefixes.alias("prefixes")
    )


def _compute_initial_stacks(boundaries: DataFrame, mask_cols: list[str]) -> DataFrame:
    """Return one row per range with the XOR of all preceding ranges. These rows have no position, so they sort first."""
    range_masks = boundaries.groupBy("part").agg(
        *(bit_xor(name).alias(name) for name in mask_cols)
    )
    ranges = boundaries.sparkSession.range(
        0, max_range_count(boundaries), numPartitions=1
    ).toDF("part")
    preceding_window = Window.orderBy("part").rowsBetween(Window.unboundedPreceding, -1)
    return ranges.join(broadcast(range_masks), "part", "left").select(
        "part",
        *(bit_xor(name).over(preceding_window).alias(name) for name in mask_cols),
    )


def _normalize_rules(rules: DataFrame) -> Stored:
    """Return valid rules as `domain, place, rule, verdict`, deduplicated on the domain-path key `place`."""
    host = _ascii_lower(col("host"))
    path = coalesce("path", lit(""))
    valid_rules = rules.where((col("host") != "") & isnotnull("verdict"))
    domain = _reverse_host(host)
    rule = concat(host, path)
    grouped_rules = valid_rules.groupBy(
        domain.alias("domain"),
        _domain_path_key(domain, path).alias("place"),
        rule.alias("rule"),
    )
    return store(grouped_rules.agg(F.max("verdict").alias("verdict")))


def _sort_key(key: Column, row_id: Column) -> Column:
    return struct(key.alias("key"), row_id.cast("bigint").alias("row"))


def _reverse_host(host: Column) -> Column:
    """Convert `www.example.org` to `org.example.www.`. The trailing dot prevents partial label matches."""
    return concat(array_join(reverse(split(host, r"\.")), "."), lit("."))


def _domain_path_key(domain: Column | str, path: Column | str) -> Column:
    """Build a composite key from a domain and path. Neither can contain the `?` separator."""
    return concat(domain, lit("?"), path)


def _ascii_lower(text: Column) -> Column:
    return translate(text, ascii_uppercase, ascii_lowercase)
