"""Allowing and blocking pages by a list of URLs of any size, in built-in functions alone.

The list's canonical URLs go into a blocked Bloom filter (Putze, Sanders and Singler, 2007), where all bits of a
key lie in one block. The filter has a bounded size and goes to every executor. Only the few keys of a page
that pass it reach the exact hash join with the list, which removes the false positives.

The filter holds the listed hosts too. A page's domains are tried first, and its path only under those that pass.
"""

from __future__ import annotations

import math
from collections.abc import Sequence
from dataclasses import dataclass

from pyspark.sql import Column, DataFrame, Row
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    approx_count_distinct,
    array,
    array_distinct,
    bit_or,
    broadcast,
    call_function,
    coalesce,
    col,
    collect_set,
    concat,
    count,
    explode,
    expr,
    format_string,
    lit,
    octet_length,
    pmod,
    raise_error,
    regexp_extract,
    size,
    split,
    struct,
    substring,
    transform,
    translate,
    when,
)

from staycast.functions.columns import any_of, array_literal, named
from staycast.llm.corpus import null_safe_join, null_to_empty
from staycast.operators.joins import salted_join
from staycast.sources.outputs import materialize

ALLOW, BLOCK = "allow", "block"
PAGE_KEYS = ("page_id", "url")
# A block is eight 64-bit words, one cache line, and a key sets one bit in each.
_WORD_COLUMNS = tuple(f"word_{number}" for number in range(8))
_HOST_AND_PATH_PATTERN = r"://([^/?#]*)([^?#]*)"
_UPPER_CASE = "ABCDEFGHIJKLMNOPQRSTUVWXYZ"
# What a row of the list takes in a hash table, besides its URL.
_ROW_BYTES = 64


@dataclass(frozen=True)
class BlockedBloomFilter:
    """A set of keys that may also admit others. ``blocks`` has a row for each block with a bit set."""

    blocks: DataFrame
    n_blocks: int

    @classmethod
    def of(cls, rows: DataFrame, key: str, n_blocks: int) -> BlockedBloomFilter:
        """The filter of a column's values."""
        words = {word: bit_or(bit) for word, bit in _bloom_bit_masks(key).items()}
        return cls(
            rows.groupBy(_bloom_block_index(key, n_blocks).alias("block")).agg(
                *named(words)
            ),
            n_blocks,
        )

    def possible_members(self, rows: DataFrame, key: str) -> DataFrame:
        """The rows whose ``key`` may be in the set. None that is in it is lost, and no row is shuffled."""
        probed = rows.withColumn("block", _bloom_block_index(key, self.n_blocks)).join(
            broadcast(self.blocks), "block"
        )
        absent = any_of(
            col(word).bitwiseAND(bit) == 0
            for word, bit in _bloom_bit_masks(key).items()
        )
        return probed.where(~absent).select(*rows.columns)


def parse_host_and_path(url: Column) -> dict[str, Column]:
    """A URL's canonical parts: no scheme, query or fragment, and A-Z lower-cased in the host.

    The host is all between the first ``://`` and the path. A URL that is null or has no ``://`` has neither.
    """
    host, path = (
        coalesce(regexp_extract(url, _HOST_AND_PATH_PATTERN, group), lit(""))
        for group in (1, 2)
    )
    return {"host": _ascii_lower(host), "path": path}


def apply_url_rules(
    pages: DataFrame,
    rules: DataFrame,
    default: str = ALLOW,
    bits_per_rule: float = 16,
    max_blocks: int = 1 << 19,
    broadcast_bytes: int = 8 << 20,
) -> DataFrame:
    """Per row of ``pages``: ``page_id``, ``url``, ``host``, ``path``, the deciding ``rule`` and the ``verdict``.

    ``rules`` has a ``host``, a ``path`` and a ``verdict``. A rule fits its host and all subdomains if the page's
    path starts with its own; a null or empty path fits all. The longest fitting rule wins, then a blocking one,
    then the last in byte order. Rules without a host or a verdict fit nothing. Pages that no rule fits, as
    those with a null or broken URL, get a null rule and ``default``. Repeated rows and null ids are judged like
    any others, a very long URL is judged whole, other columns are ignored, and no rows give no rows.

    The filter never has more than ``max_blocks`` blocks; a longer list only lets more keys through to the join.
    The list itself is broadcast up to ``broadcast_bytes``, and joined with salt beyond.
    """
    listed = materialize(_normalise_rules(rules))
    n_keys, n_bytes, depths, path_lengths = _summarize_blocklist(listed)
    n_blocks = max(
        1,
        min(math.ceil(n_keys * bits_per_rule / (64 * len(_WORD_COLUMNS))), max_blocks),
    )
    bloom = BlockedBloomFilter.of(
        listed.select(explode(array("domain", "rule")).alias("key")), "key", n_blocks
    )

    urls = pages.select(*PAGE_KEYS, *named(parse_host_and_path(col("url"))))
    suspects = bloom.possible_members(
        find_candidate_rules(urls, bloom, depths, path_lengths), "rule"
    )
    verdicts = listed.select("rule", "verdict")
    if n_bytes <= broadcast_bytes:
        hits = suspects.join(broadcast(verdicts), "rule")
    else:
        hits = salted_join(
            suspects, verdicts.hint("shuffle_hash"), "rule", PAGE_KEYS, "inner"
        )

    rank = struct(F.length("rule"), col("verdict") == BLOCK, "rule", "verdict")
    winners = hits.groupBy(*PAGE_KEYS).agg(F.max(rank).alias("winner"))
    return null_safe_join(urls, winners, PAGE_KEYS, "left").select(
        *urls.columns,
        "winner.rule",
        coalesce("winner.verdict", lit(default)).alias("verdict"),
    )


def find_candidate_rules(
    urls: DataFrame,
    domains: BlockedBloomFilter,
    depths: Sequence[int],
    path_lengths: Sequence[int],
) -> DataFrame:
    """Per page, each ``rule`` that would fit its ``host`` and ``path`` and whose domain may be among ``domains``.

    Only domains of the given numbers of labels and paths of the given lengths are formed.
    """
    suffixes = transform(
        array_literal(depths, "int"),
        lambda depth: call_function("substring_index", "host", lit("."), -depth),
    )
    hosted = urls.select(
        *PAGE_KEYS, "path", explode(array_distinct(suffixes)).alias("domain")
    )
    lengths = F.filter(
        array_literal(path_lengths, "int"), lambda length: length <= F.length("path")
    )
    rules = transform(
        lengths, lambda length: concat("domain", substring("path", 1, length))
    )
    return domains.possible_members(hosted, "domain").select(
        *PAGE_KEYS, explode(rules).alias("rule")
    )


def _normalise_rules(rules: DataFrame) -> DataFrame:
    host = _ascii_lower(null_to_empty("host"))
    path = null_to_empty("path")
    verdict = col("verdict").cast("string")
    well_formed = (
        verdict.isin(ALLOW, BLOCK)
        & ~host.contains("/")
        & ((path == "") | path.startswith("/"))
    )
    complaint = format_string(
        "Not a URL rule: %s, host '%s', path '%s'", verdict, host, path
    )
    return rules.where((host != "") & verdict.isNotNull()).select(
        host.alias("domain"),
        concat(host, path).alias("rule"),
        when(well_formed, verdict).otherwise(raise_error(complaint)).alias("verdict"),
        size(split(host, r"\.")).alias("depth"),
        F.length(path).alias("path_length"),
        (octet_length(host) + octet_length(path) + _ROW_BYTES).alias("bytes"),
    )


def _summarize_blocklist(listed: DataFrame) -> Row:
    """The list's number of keys, its bytes, and its distinct host depths and path lengths.

    It takes n * n / 2 bytes of rules to have n distinct lengths, so even a list of a terabyte has few.
    """
    n_keys = count("*") + approx_count_distinct("domain")
    n_bytes = coalesce(F.sum("bytes"), lit(0))
    return listed.agg(
        n_keys, n_bytes, collect_set("depth"), collect_set("path_length")
    ).first()


def _ascii_lower(text: Column) -> Column:
    return translate(text, _UPPER_CASE, _UPPER_CASE.lower())


def _bloom_block_index(key: str, n_blocks: int) -> Column:
    return pmod(F.hash(key), lit(n_blocks))


def _bloom_bit_masks(key: str) -> dict[str, Column]:
    """The bit that a key sets in each word of its block, each chosen by six bits of one hash."""
    return {
        word: expr(f"shiftleft(1L, int(xxhash64({key}) >> {6 * n} & 63))")
        for n, word in enumerate(_WORD_COLUMNS)
    }
