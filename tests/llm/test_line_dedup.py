"""Test line chunking and deduplication against Python reference implementations."""

import random
import re
from itertools import pairwise

import pytest
import xxhash

from tests.comparison import assert_same_rows, get_physical_plan
from tests.llm.corpora import texts_by_id, documents, edge_case_rows, random_text
from tillmark.llm.line_dedup import ChunkingConfig, line_chunks, remove_repeated_chunks


def non_blank_indices(lines):
    return [i for i, line in enumerate(lines) if line.strip(" \t\v\f\r")]


def reference_chunks(lines, window, radius):
    def rolling_hash(end):
        value = 0
        for shift, line in enumerate(
            reversed(lines[max(end - window + 1, 0) : end + 1])
        ):
            line_hash = xxhash.xxh64_intdigest(line.encode(), seed=42)
            value ^= (line_hash << shift | line_hash >> 64 - shift) % 2**64
        return value - 2**64 * (value >> 63)

    hashes = [rolling_hash(end) for end in range(len(lines))]
    boundaries = [
        i + 1
        for i in range(radius, len(lines) - radius - 1)
        if hashes[i] < min(hashes[i - radius : i] + hashes[i + 1 : i + radius + 1])
    ]
    return [
        tuple(lines[start:end]) for start, end in pairwise([0, *boundaries, len(lines)])
    ]


def reference_chunk_positions(rows, chunking):
    for doc_id, text in rows:
        lines = text.split("\n")
        non_blank = non_blank_indices(lines)
        if len(non_blank) > 1:
            for chunk in reference_chunks(
                [lines[i] for i in non_blank], chunking.window, chunking.radius
            ):
                chunk_indices, non_blank = (
                    non_blank[: len(chunk)],
                    non_blank[len(chunk) :],
                )
                yield doc_id, chunk_indices[0], chunk_indices[-1] - chunk_indices[0] + 1


def reference_line_dedup(rows):
    seen = set()
    for doc_id, text in texts_by_id(rows).items():
        lines, removed = (text or "").split("\n"), set()
        non_blank = non_blank_indices(lines)
        bounds = [0, *non_blank[1:], len(lines)]
        for n, (first, last) in enumerate(pairwise(non_blank)):
            if (pair := tuple(lines[first : last + 1])) in seen:
                removed.update(range(bounds[n], bounds[n + 2]))
            seen.add(pair)
        yield doc_id, text and "\n".join(
            line for i, line in enumerate(lines) if i not in removed
        ), len(removed)


def run_line_dedup(spark, texts):
    results = remove_repeated_chunks(documents(spark, list(enumerate(texts)))).collect()
    return [(row.text, row.n_removed_lines) for row in sorted(results)]


@pytest.mark.parametrize(
    "chunking",
    [ChunkingConfig(), ChunkingConfig(window=3, radius=2, fingerprint_bits=6)],
)
def test_removes_later_duplicates_of_a_block_at_any_offset(cluster_spark, chunking):
    rng = random.Random(0)
    footer = [f"footer {n}: {random_text(rng, 5)}" for n in range(30)]

    def random_lines(n):
        return [random_text(rng, 8) for _ in range(n)]

    texts = [
        "\n".join([*random_lines(n % 7), *footer, *random_lines(n % 3)])
        for n in range(40)
    ]
    texts += [
        "\n".join([*random_lines(3), "Share this page", *random_lines(3)])
        for _ in range(10)
    ]
    texts += [
        texts[45],
        "\n".join(random_lines(20) * 2),
        "a\n\n\nb\n",
        "a\n\n\nb\n",
        "\n" * 9,
        "\n" * 9,
    ]
    rows = [*enumerate(texts), *edge_case_rows()]
    docs = documents(cluster_spark, rows)
    result = remove_repeated_chunks(docs, chunking)
    actual = {row.doc_id: row for row in result.collect()}

    assert_same_rows(
        [(*row[:2], row.n_removed_lines) for row in actual.values()],
        reference_line_dedup(rows),
    )
    assert actual[0].text == texts[0] and all(
        actual[n].n_removed_lines >= 15 for n in range(1, 40)
    )
    assert (
        all("Share this page" in actual[n].text for n in range(40, 50))
        and actual[50].text == ""
    )
    assert (
        result.columns == docs.columns
        and actual[1].repeats == actual[1].lines == "extra"
    )
    assert not re.search("Python|Arrow|Pandas", get_physical_plan(result))


def test_fully_removes_short_duplicate_blocks_between_unique_lines(spark):
    texts, expected = [], []
    for size in range(2, 7):
        block = [f"line {n} of {size}" for n in range(size)]
        for copy in range(12):
            unique_lines = [f"own line {n} of page {len(texts)}" for n in range(7)]
            texts.append(
                "\n".join(
                    [
                        *unique_lines[: 1 + copy % 6],
                        *block,
                        *unique_lines[1 + copy % 6 :],
                    ]
                )
            )
            expected.append(("\n".join(unique_lines), size) if copy else (texts[-1], 0))
    assert run_line_dedup(spark, texts) == expected


@pytest.mark.parametrize(
    "chunking",
    [ChunkingConfig(), ChunkingConfig(window=3, radius=2, fingerprint_bits=6)],
)
def test_detects_duplicate_blocks_containing_blank_lines(spark, chunking):
    rng = random.Random(1)
    line_pool = [*(random_text(rng, 4) for _ in range(25)), *["", "", " ", "\r"] * 5]
    texts = ["\n".join(rng.choices(line_pool, k=rng.randrange(30))) for _ in range(200)]
    rows = list(
        enumerate(
            [
                *texts,
                *texts[:20],
                *(f"top {n}\n{texts[n]}\n\nend {n}" for n in range(20, 40)),
            ]
        )
    )
    docs = documents(spark, rows)

    actual = remove_repeated_chunks(docs, chunking).collect()
    assert_same_rows(
        [(*row[:2], row.n_removed_lines) for row in actual], reference_line_dedup(rows)
    )
    assert_same_rows(
        [row[:3] for row in line_chunks(docs, chunking).collect()],
        reference_chunk_positions(rows, chunking),
    )


def test_collapses_runs_of_identical_lines(spark):
    cases = {
        f"top {n}\n" + f"run {n}\n" * n + "end": (f"top {n}\nrun {n}\nend", n - 1)
        for n in (3, 6, 93, 20_000)
    }
    cases["spaced\n\n" * 8 + "end"] = ("spaced\n\nend", 14)
    cases["twice\ntwice"] = ("twice\ntwice", 0)
    cases["later\n" + "run 6\n" * 4 + "page"] = ("later\npage", 4)
    assert run_line_dedup(spark, cases) == list(cases.values())
