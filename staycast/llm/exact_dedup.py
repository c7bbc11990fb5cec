"""Exact deduplication by chunk recipes, in built-in functions alone.

A text is cut where its own content says so, which gives shared passages the same chunks wherever they stand.
The distinct chunks are shuffled once, to verify their fingerprints byte by byte. From then on a document is
its recipe, the ordered list of its chunks' identifiers, and equal recipes mean equal texts.
"""

from __future__ import annotations

from dataclasses import dataclass

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    array_compact,
    array_join,
    array_prepend,
    coalesce,
    col,
    collect_set,
    count,
    explode,
    flatten,
    is_valid_utf8,
    lit,
    map_from_entries,
    octet_length,
    pmod,
    posexplode,
    regexp_extract_all,
    sequence,
    sha2,
    shiftright,
    size,
    sort_array,
    struct,
    substring,
    transform,
    try_element_at,
    when,
    xxhash64,
    zip_with,
)

from staycast.functions.columns import let
from staycast.llm.corpus import (
    DOCUMENT_KEYS,
    select_keyed_text,
    null_safe_join,
    select_kept_documents,
)
from staycast.operators.joins import salted_join
from staycast.sources.outputs import materialize

# A chunk may end after a full stop or a line break.
_SENTENCE_PATTERN = r"[^.\n]++[.\n]?|[.\n]"


@dataclass(frozen=True)
class ChunkingConfig:
    """How texts are cut and chunks are named. No setting changes which documents are equal."""

    average_bytes: int = 2_048
    max_bytes: int = 16_384
    fingerprint_bits: int = 64

    def chunks(self, text: Column) -> Column:
        """The chunks of a text, as an array of bytes that add up to it.

        A sentence ends a chunk if its hash says so, with a chance in proportion to its length.
        """

        def ends_chunk(sentence: Column) -> Column:
            return pmod(xxhash64(sentence), lit(self.average_bytes)) < octet_length(
                sentence
            )

        def grouped(sentences: Column) -> Column:
            def between(ends: Column) -> Column:
                starts = F.slice(array_prepend(ends, 0), 1, size(ends))
                return zip_with(
                    starts,
                    ends,
                    lambda a, b: array_join(F.slice(sentences, a + 1, b - a), ""),
                )

            last = size(sentences) - 1
            ends = transform(
                sentences,
                lambda sentence, n: when(ends_chunk(sentence) | (n == last), n + 1),
            )
            return let(array_compact(ends), between)

        def limited(chunk: Column) -> Column:
            starts = sequence(lit(1), octet_length(chunk), lit(self.max_bytes))
            return transform(
                starts, lambda start: substring(chunk, start, self.max_bytes)
            )

        # A pattern would read all broken byte sequences as one and the same character.
        sentences = when(
            is_valid_utf8(text), regexp_extract_all(text, lit(_SENTENCE_PATTERN), 0)
        )
        return flatten(
            transform(
                let(sentences.otherwise(array(text)), grouped).cast("array<binary>"),
                limited,
            )
        )

    def fingerprint(self, chunk: Column) -> Column:
        """A short name for a chunk, which different chunks may share."""
        return shiftright(xxhash64(chunk), 64 - self.fingerprint_bits)


def build_chunk_dictionary(
    docs: DataFrame, chunking: ChunkingConfig = ChunkingConfig()
) -> DataFrame:
    """Each distinct ``chunk`` with its identifier: a ``fingerprint`` and a ``variant``.

    Chunks that share a fingerprint but differ in their bytes are its variants 0, 1 and so on. Copies of a
    chunk are combined before the shuffle, so a very common one reaches its task once per partition.
    """
    chunks = select_keyed_text(docs).select(
        explode(chunking.chunks(col("text"))).alias("chunk")
    )
    alike = chunks.groupBy(chunking.fingerprint(col("chunk")).alias("fingerprint"))
    variants = alike.agg(sort_array(collect_set("chunk")).alias("variants"))
    return variants.select(
        "fingerprint", posexplode("variants").alias("variant", "chunk")
    )


def build_chunk_recipes(
    docs: DataFrame, chunking: ChunkingConfig = ChunkingConfig()
) -> DataFrame:
    """Each row's ``recipe`` of identifiers from ``chunk_dictionary``, and its ``text_sha256``.

    Recipes are written where the texts lie. Only the rare later variants have to be looked up.
    """
    texts = select_keyed_text(docs)
    chunks = chunking.chunks(col("text"))
    later_variants = materialize(
        build_chunk_dictionary(docs, chunking).where("variant > 0").drop("fingerprint")
    )
    corrections = (
        texts.select(*DOCUMENT_KEYS, posexplode(chunks).alias("position", "chunk"))
        .join(later_variants, "chunk")
        .groupBy(*DOCUMENT_KEYS)
        .agg(
            map_from_entries(collect_set(struct("position", "variant"))).alias(
                "variants"
            )
        )
    )
    drafts = texts.select(
        *DOCUMENT_KEYS,
        sha2("text", 256).alias("text_sha256"),
        transform(chunks, lambda chunk: chunking.fingerprint(chunk)).alias(
            "fingerprints"
        ),
    )

    def identifier(fingerprint: Column, position: Column) -> Column:
        variant = coalesce(try_element_at("variants", position), lit(0))
        return struct(fingerprint.alias("fingerprint"), variant.alias("variant"))

    recipe = transform("fingerprints", identifier).alias("recipe")
    return null_safe_join(drafts, corrections, DOCUMENT_KEYS, "left").select(
        *DOCUMENT_KEYS, "text_sha256", recipe
    )


def find_exact_duplicates(
    docs: DataFrame, chunking: ChunkingConfig = ChunkingConfig()
) -> DataFrame:
    """Per row: ``keep_id``, ``group_size``, ``kept`` and ``text_sha256`` within its group of identical texts.

    The largest id of a group is kept, and a null id only where the group has no other. Null and empty texts
    form one group. Repeats of a row each count in the size and share one verdict. Very long texts are compared
    whole, other columns are ignored, and no rows give no rows.
    """
    recipes = materialize(build_chunk_recipes(docs, chunking))
    groups = recipes.groupBy("recipe").agg(
        F.max("doc_id").alias("largest_id"), count("*").alias("n_rows")
    )
    keep_id = coalesce("largest_id", "doc_id")
    return salted_join(
        recipes, groups.where("n_rows > 1"), "recipe", DOCUMENT_KEYS, "left"
    ).select(
        *DOCUMENT_KEYS,
        keep_id.alias("keep_id"),
        coalesce("n_rows", lit(1)).alias("group_size"),
        keep_id.eqNullSafe(col("doc_id")).alias("kept"),
        "text_sha256",
    )


def drop_exact_duplicates(
    docs: DataFrame, chunking: ChunkingConfig = ChunkingConfig()
) -> DataFrame:
    """One row of ``docs`` per distinct text, with all its columns: the one that ``exact_duplicates`` keeps."""
    return select_kept_documents(docs, find_exact_duplicates(docs, chunking))
