"""Deduplicate blocks of lines across a corpus, such as menus, footers and licences, using only built-in functions.

Content-defined chunking splits each text at the local minima of a rolling hash over its line hashes. A boundary
depends only on a few neighbouring lines, so a block is chunked the same way wherever it appears, and an inserted
line affects only adjacent chunks. A short block, or the edge of a long one, shares its chunk with other text, so a
second pass compares all pairs of consecutive lines that are not inside a repeated chunk. Both passes find candidates
by fingerprint and confirm them by byte comparison.

Blank lines are ignored when forming chunks and pairs. They are kept or removed with the preceding line, or with the
following line at the start of a text. A block's content runs from its first to its last non-blank line.
"""

from typing import NamedTuple

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from tillmark.functions.expressions import named_columns
from tillmark.llm.documents import deduplicate_by_id, unique_column_name
from tillmark.llm.sql_text import let
from tillmark.operators.joins import lookup_join
from tillmark.sources.scratch import materialize, release

_LINES = r"split(text, '\n')"


class ChunkingConfig(NamedTuple):
    """Chunking settings: a chunk ends where the rolling hash of ``window`` lines is minimal within ``radius`` lines.

    Chunks have more than ``radius`` non-blank lines, and ``2 * radius + 1`` on average. Lowering
    ``fingerprint_bits`` causes more byte comparisons but never changes the result.
    """

    window: int = 2
    radius: int = 1
    fingerprint_bits: int = 64


def line_chunks(
    docs: DataFrame, config: ChunkingConfig = ChunkingConfig()
) -> DataFrame:
    """Return each chunk's ``doc_id``, position, length and ``fingerprint``, for texts with multiple non-blank lines."""
    window, radius, fingerprint_bits = config
    lagged_hashes = {
        lag: f"coalesce(get(hashes, i - {lag}), 0L)" for lag in range(1, window)
    }
    rotated_hashes = [
        f"(shiftleft({expr}, {lag}) | shiftrightunsigned({expr}, {64 - lag}))"
        for lag, expr in lagged_hashes.items()
    ]
    local_min_checks = [
        f"get(rolling, i - 1) < get(rolling, i - 1 + {offset})"
        for offset in range(-radius, radius + 1)
        if offset
    ]
    is_boundary = " AND ".join([f"size(hashes) - i > {radius}", *local_min_checks])
    chunks_expr = let(
        f"transform(sequence(0, size(cuts) - 2), k -> {_block_struct('cuts[k]', 'cuts[k + 1] - cuts[k]', fingerprint_bits)})",
        rolling=f"transform(hashes, (newest, i) -> {' ^ '.join(['newest', *rotated_hashes])})",
        cuts=f"filter(sequence(0, size(hashes)), i -> i = 0 OR i = size(hashes) OR {is_boundary})",
    )
    return _explode_blocks(docs, chunks_expr)


def line_pairs(docs: DataFrame, fingerprint_bits: int = 64) -> DataFrame:
    """Return each pair of consecutive non-blank lines, with the same schema as :func:`line_chunks`."""
    return _explode_blocks(
        docs,
        f"transform(sequence(0, size(hashes) - 2), k -> {_block_struct('k', '2', fingerprint_bits)})",
    )


def find_repeated_chunks(
    docs: DataFrame, config: ChunkingConfig = ChunkingConfig()
) -> DataFrame:
    """Return sorted ``repeats`` per affected document: chunks and line pairs byte-identical to an earlier one.

    Earlier means a smaller ``doc_id``, which must be a unique key, or an earlier line of the same document. Repeats
    may overlap, but are never nested.
    """
    duplicate_chunks = _find_duplicate_blocks(docs, line_chunks(docs, config))
    # Skip pairs inside a duplicate chunk: they are removed with it and cannot be a first occurrence.
    covered_pairs = duplicate_chunks.selectExpr(
        "doc_id",
        "explode(sequence(first_line, first_line + n_lines - 2)) AS first_line",
    )
    remaining_pairs = line_pairs(docs, config.fingerprint_bits).join(
        covered_pairs, ["doc_id", "first_line"], "left_anti"
    )
    duplicate_pairs = _find_duplicate_blocks(docs, remaining_pairs)
    repeats = materialize(
        duplicate_chunks.unionByName(duplicate_pairs)
        .groupBy("doc_id")
        .agg(
            *named_columns(
                repeats="sort_array(collect_list(struct(first_line, n_lines)))"
            )
        ),
        "repeats",
    )
    release(duplicate_chunks, duplicate_pairs)
    return repeats


def remove_repeated_chunks(
    docs: DataFrame,
    config: ChunkingConfig = ChunkingConfig(),
    count_as: str = "n_removed_lines",
) -> DataFrame:
    """Remove the blocks found by :func:`find_repeated_chunks` and add the removed line count as column ``count_as``.

    The first occurrence of a block is kept, as is a line that only repeats in isolation. A run of three or more
    identical lines duplicates its own first pair, so at most its first line is kept. Null and empty texts are
    unchanged, and a text with all its lines removed becomes empty. Null and duplicate ids are handled as in
    :func:`deduplicate_by_id`. Other columns pass through, unless one is named ``count_as``.
    """
    docs = deduplicate_by_id(docs)
    repeats_col = unique_column_name(docs, "repeats")
    retained_col = unique_column_name(docs, "kept_lines")
    # A gap's leading blank lines are removed with the preceding repeat. An entirely blank first gap is also removed.
    gap_expr = let(
        "IF(first_filled = 0, array(), slice(gap, IF(k = 0, 1, first_filled), size(gap)))",
        start=f"coalesce(get({repeats_col}, k - 1).first_line + get({repeats_col}, k - 1).n_lines, 0)",
        gap=f"slice(lines, start + 1, greatest(coalesce(get({repeats_col}, k).first_line, size(lines)) - start, 0))",
        first_filled=r"int(array_position(transform(gap, line -> line RLIKE r'\S'), true))",
    )
    retained_expr = let(
        f"flatten(transform(sequence(0, size({repeats_col})), k -> {gap_expr}))",
        lines=_LINES,
    )
    column_updates = {
        "text": F.expr(
            rf"IF({retained_col} IS NULL, text, array_join({retained_col}, '\n'))"
        ),
        count_as: F.expr(
            f"IF({retained_col} IS NULL, 0L, size({_LINES}) - size({retained_col}))"
        ),
    }
    repeats = find_repeated_chunks(
        docs.select("doc_id", "text"), config
    ).withColumnRenamed("repeats", repeats_col)
    joined = _join_texts(docs, repeats, "left").withColumn(
        retained_col, F.expr(f"IF({repeats_col} IS NULL, NULL, {retained_expr})")
    )
    return joined.withColumns(column_updates).drop(repeats_col, retained_col)


def _explode_blocks(docs: DataFrame, blocks_expr: str) -> DataFrame:
    """Explode ``blocks_expr``, an array expression over the indices (``filled``) and ``hashes`` of non-blank lines."""
    doc_blocks_expr = let(
        f"IF(size(filled) > 1, {blocks_expr}, array())",
        lines=_LINES,
        filled=r"filter(sequence(0, size(lines) - 1), i -> lines[i] RLIKE r'\S')",
        hashes="transform(filled, i -> xxhash64(lines[i]))",
    )
    return docs.filter(F.col("text").contains("\n")).selectExpr(
        "doc_id", f"inline({doc_blocks_expr})"
    )


def _block_struct(start: str, n_non_blank: str, fingerprint_bits: int) -> str:
    """Build SQL for the position, length and fingerprint of ``n_non_blank`` lines starting at ``filled[start]``."""
    return f"""named_struct(
        'first_line', filled[{start}],
        'n_lines', filled[{start} + {n_non_blank} - 1] - filled[{start}] + 1,
        'fingerprint', shiftrightunsigned(xxhash64(slice(hashes, {start} + 1, {n_non_blank})), {64 - fingerprint_bits}))"""


def _join_texts(docs: DataFrame, positions: DataFrame, how: str = "inner") -> DataFrame:
    """Shuffle hash join on ``doc_id`` to avoid sorting texts. ``positions`` grows with the corpus, so no broadcast."""
    return docs.join(positions.hint("shuffle_hash"), "doc_id", how)


def _find_duplicate_blocks(docs: DataFrame, blocks: DataFrame) -> DataFrame:
    """Return the ``doc_id``, position and length of each block that is byte-identical to an earlier one."""
    blocks = materialize(blocks, "blocks")
    duplicate_fingerprints = (
        blocks.groupBy("fingerprint").count().filter("count > 1").select("fingerprint")
    )
    positions = (
        lookup_join(blocks, duplicate_fingerprints, "fingerprint")
        .groupBy("doc_id")
        .agg(
            *named_columns(
                places="collect_list(struct(first_line, n_lines, fingerprint))"
            )
        )
    )
    content_expr = (
        r"array_join(slice(lines, place.first_line + 1, place.n_lines), '\n')"
    )
    candidates_expr = let(
        f"transform(places, place -> struct(place AS place, {content_expr} AS content))",
        lines=_LINES,
    )
    candidates = materialize(
        _join_texts(docs.select("doc_id", "text"), positions)
        .selectExpr("doc_id", f"inline({candidates_expr})")
        .select("doc_id", "place.*", "content"),
        "suspects",
    )
    first_occurrences = candidates.groupBy(
        "fingerprint", *named_columns(original="binary(content)")
    ).agg(*named_columns(origin="min(struct(doc_id, first_line))"))
    duplicates = materialize(
        lookup_join(candidates, first_occurrences, "fingerprint")
        .filter("binary(content) = original AND struct(doc_id, first_line) > origin")
        .select("doc_id", "first_line", "n_lines"),
        "copies",
    )
    release(blocks, candidates)
    return duplicates
