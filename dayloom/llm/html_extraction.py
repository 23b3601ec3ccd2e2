"""Extract the main text of web pages by removing boilerplate shared across a host's pages.

The token streams of a host's pages are concatenated, and a suffix array gives the support of each
long token n-gram: the number of pages containing it. Text blocks covered by repeated n-grams are
boilerplate, while unique text is kept. Repetition alone cannot distinguish a duplicated article
from a template, or a user comment from a paragraph, and a single-page host has no repeats. These
cases rely on HTML tags. Classes and ids are only hints, overridden by long prose unique to the
page unless they indicate comments or ads.

Large hosts are split into partitions, but support is still host-wide: page counts for n-grams in
multiple partitions are summed, and the totals are sent back to those partitions only. To avoid
shuffling all other n-grams, partitions first compare seeds. An n-gram's seed is the minimum hash of
the shorter n-grams within it (Schleimer, Wilkerson and Aiken, 2003), so identical n-grams always
share a seed, and adjacent ones usually do.
"""

from __future__ import annotations

from collections.abc import Iterator
from dataclasses import dataclass
from functools import cached_property

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
import xxhash
import zstandard
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from dayloom.llm.buffers import (
    doubling_steps,
    lengths_to_offsets,
    parent_indices,
    ranges,
    run_starts,
    valid_window_mask,
    window_hashes,
)
from dayloom.llm.expressions import null_to_empty
from dayloom.llm.html_tokens import ARTICLE, CHROME, Blocks, tokenize
from dayloom.llm.suffixes import prefix_doubling_sort
from dayloom.operators.keyed import broadcast_if_small, lookup
from dayloom.session import materialize

_HOST_PATTERN = r"^\s*(?:(?:[a-z][a-z0-9+.-]*:)?//)?(?:[^/?#@]*@)?([^/?#:\s]*)"
_PAGE = ("page_id", "url")
_SITE = ("site", "site_part")
_SEED_PACK_SCHEMA = "site string, site_part long, bucket long, keys array<int>"
_RUN_PACK_SCHEMA = (
    "site string, site_part long, bucket long, keys array<long>, pages array<int>"
)
_SEED_TOKENS = 5
# Word weight multiplier per zone level, and the penalty in zone levels for a class or id hint.
_ZONE_WEIGHT, _NAME_ZONES = 3.0, 1.5


@dataclass(frozen=True)
class BoilerplateRules:
    """Thresholds for classifying an n-gram of ``min_tokens`` tags and words as host boilerplate.

    An n-gram on at least ``repeat_pages`` pages is repeated, and is removed unless it is in the
    page's core, the container with the most page-specific text. If the core itself appears on
    several pages, that many pages count as one. At ``template_pages`` pages or more, the n-gram is
    also removed from the core, unless the core is marked up as an article, whose paragraphs may be
    quoted elsewhere. No threshold depends on the host's size. ``prose_words`` is the minimum number
    of non-repeated words needed to override markup hints.
    """

    min_tokens: int = 8
    repeat_pages: int = 2
    template_pages: int = 5
    prose_words: int = 25


def extract_main_text(
    pages: DataFrame,
    rules: BoilerplateRules = BoilerplateRules(),
    pages_per_part: int = 500,
    bytes_per_part: int = 2**23,
) -> DataFrame:
    """Return ``page_id``, ``url`` and the main ``text`` for each ``(page_id, url, html)`` row.

    Character references are decoded, and retained words are joined by single spaces. ``n_repeated``
    counts the page's tokens that start a repeated n-gram. Null html and pages without main text
    produce empty text. Pages whose url is null or has no host are grouped as one host. Duplicate
    rows count as separate pages, and every copy of an article retains its text. Ties for the core
    go to the first container. Pages are never truncated, and empty input returns no rows.
    ``pages_per_part`` and ``bytes_per_part`` limit the data per task and do not affect the result.
    """
    tokenized = _tokenize_pages(pages, pages_per_part, bytes_per_part).repartition(
        "host", "part"
    )
    grouped = tokenized.groupBy("host", "part")

    def compute_seeds(partition: pa.Table) -> pa.Table:
        seeds = np.zeros(0, np.int64)
        if partition["parts"][0].as_py() > 1:
            seeds = _TokenStreams(partition, rules.min_tokens).distinct_seeds()
        return _pack_into_buckets(partition, seeds, keys=seeds.astype(np.int32))

    def count_ngram_pages(partition: pa.Table, shared_seeds: pa.Table) -> pa.Table:
        ngrams = support = np.zeros(0, np.int64)
        if partition and shared_seeds:
            ngrams, support = _TokenStreams(partition, rules.min_tokens).runs_of(
                _flatten_column(shared_seeds, "keys")
            )
        return _pack_into_buckets(
            partition, ngrams, keys=ngrams, pages=support.astype(np.int32)
        )

    def extract_texts(partition: pa.Table, seeds_and_counts: pa.Table) -> pa.Table:
        texts = pa.array([], pa.string())
        repeat_counts = pa.array([], pa.int64())
        if partition:
            streams = _TokenStreams(partition, rules.min_tokens)
            support = streams.support()
            if seeds_and_counts:
                ngrams, _ = streams.runs_of(_flatten_column(seeds_and_counts, "keys"))
                positions, ngram_ids = streams.find(
                    _flatten_column(
                        _pack_into_buckets(partition, ngrams, keys=ngrams), "keys"
                    )
                )
                support[positions] = _flatten_column(
                    seeds_and_counts.sort_by("bucket"), "pages"
                )[ngram_ids]
            texts = streams.main_texts(support, rules)
            repeat_counts = pa.array(
                streams.count_per_page(support >= rules.repeat_pages)
            )
        return (
            partition.select(_PAGE)
            .append_column("text", texts)
            .append_column("n_repeated", repeat_counts)
        )

    shared_seeds = _find_cross_partition_keys(
        grouped.applyInArrow(compute_seeds, _SEED_PACK_SCHEMA)
    )
    page_counts = _sum_page_counts(
        grouped.cogroup(shared_seeds.groupBy(*_SITE)).applyInArrow(
            count_ngram_pages, _RUN_PACK_SCHEMA
        )
    )
    # Only the totals are sent back; each partition recomputes the matching n-grams from its seeds.
    seeds_and_counts = shared_seeds.unionByName(
        page_counts, allowMissingColumns=True
    ).groupBy(*_SITE)
    output_schema = tokenized.selectExpr(
        *_PAGE, "string(NULL) AS text", "bigint(NULL) AS n_repeated"
    ).schema
    return grouped.cogroup(seeds_and_counts).applyInArrow(extract_texts, output_schema)


def _tokenize_pages(
    pages: DataFrame, pages_per_part: int, bytes_per_part: int
) -> DataFrame:
    """Parse pages into compressed ``tokens`` and ``blocks``, and assign a host partition (``part``)."""
    host = F.regexp_extract(F.lower(null_to_empty("url")), _HOST_PATTERN, 1).alias(
        "host"
    )
    with_host = pages.select(*_PAGE, host, null_to_empty("html").alias("html"))
    partition_estimates = (
        F.count("*") / pages_per_part,
        F.sum(F.octet_length("html")) / bytes_per_part,
    )
    partition_counts = with_host.groupBy("host").agg(
        F.ceil(F.greatest(*partition_estimates)).alias("parts")
    )
    large_hosts = broadcast_if_small(materialize(partition_counts.filter("parts > 1")))

    def parse_batches(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        compressor = zstandard.ZstdCompressor(level=1)
        for batch in batches:
            streams, layouts = [], []
            for html in batch["html"]:
                tokens, blocks = tokenize(html.as_py())
                streams.append(compressor.compress(" ".join(tokens).encode()))
                layouts.append(compressor.compress(np.array(blocks, "<i4").tobytes()))
            parsed = batch.drop_columns("html").append_column(
                "tokens", pa.array(streams)
            )
            yield parsed.append_column("blocks", pa.array(layouts))

    salted = (
        lookup(with_host, large_hosts, ["host"])
        .withColumn("parts", F.coalesce("parts", F.lit(1)))
        .withColumn("part", F.pmod(F.xxhash64(*_PAGE, "html"), "parts"))
    )
    placeholder_columns = dict.fromkeys(
        ("tokens", "blocks"), F.lit(None).cast("binary")
    )
    return salted.mapInArrow(
        parse_batches, salted.drop("html").withColumns(placeholder_columns).schema
    )


def _pack_into_buckets(
    partition: pa.Table, hashes: np.ndarray, **columns: np.ndarray
) -> pa.Table:
    """Bucket the columns into lists by ``hashes``, with as many buckets as the host has partitions."""
    buckets = (hashes >> 32) % (partition["parts"][0].as_py() if partition else 1)
    order = buckets.argsort(kind="stable")
    starts = run_starts(buckets[order])
    offsets = np.append(starts, len(order))
    first_row = np.zeros_like(starts)
    site_columns = {
        "site": partition["host"].take(first_row),
        "site_part": partition["part"].take(first_row),
    }
    list_columns = {
        name: pa.ListArray.from_arrays(offsets, columns[name][order])
        for name in columns
    }
    return pa.table({**site_columns, "bucket": buckets[order[starts]], **list_columns})


def _find_cross_partition_keys(bucketed: DataFrame) -> DataFrame:
    """Return each partition's ``keys`` that also occur in another partition of the same host."""

    def filter_shared_keys(bucket: pa.Table) -> pa.Table:
        keys, key_ids, offsets = _factorize_keys(bucket)
        is_shared = np.bincount(key_ids)[key_ids] > 1
        offsets = lengths_to_offsets(is_shared)[offsets]
        shared_keys = pa.ListArray.from_arrays(offsets, keys[is_shared])
        return (
            bucket.drop_columns("keys")
            .append_column("keys", shared_keys)
            .filter(np.diff(offsets) > 0)
        )

    return bucketed.groupBy("site", "bucket").applyInArrow(
        filter_shared_keys, bucketed.schema
    )


def _sum_page_counts(bucketed: DataFrame) -> DataFrame:
    """Replace each partition's ``keys`` with their host-wide ``pages`` totals, in the same order."""

    def sum_bucket(bucket: pa.Table) -> pa.Table:
        _, key_ids, offsets = _factorize_keys(bucket)
        totals = np.bincount(key_ids, _flatten_column(bucket, "pages")).clip(
            0, 2**31 - 1
        )
        page_counts = pa.ListArray.from_arrays(
            offsets, totals.astype(np.int32)[key_ids]
        )
        return bucket.drop_columns(["keys", "pages"]).append_column(
            "pages", page_counts
        )

    return bucketed.groupBy("site", "bucket").applyInArrow(
        sum_bucket, bucketed.drop("keys").schema
    )


def _factorize_keys(table: pa.Table) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
    """Return the flattened ``keys``, their dictionary-encoded ids and the list offsets."""
    keys = _flatten_column(table, "keys")
    sizes = pc.list_value_length(table["keys"]).to_numpy()
    return (
        keys,
        pc.dictionary_encode(keys).indices.to_numpy(),
        lengths_to_offsets(sizes),
    )


def _flatten_column(table: pa.Table, col_name: str) -> np.ndarray:
    return pc.list_flatten(table[col_name]).to_numpy()


class _TokenStreams:
    """Concatenated token streams of one host partition, analysed as n-grams of ``width`` tokens."""

    def __init__(self, partition: pa.Table, width: int):
        decompress = zstandard.ZstdDecompressor().decompress
        decompressed = pa.array(
            map(decompress, partition["tokens"].to_pylist()), pa.large_binary()
        )
        streams = pc.ascii_split_whitespace(decompressed.view(pa.large_string()))
        self._width = width
        self._tokens = streams.flatten().dictionary_encode()
        self._offsets = streams.offsets.to_numpy()
        self._page_of = parent_indices(self._offsets)
        self._fits = valid_window_mask(self._offsets, width)
        self._layouts = map(decompress, partition["blocks"].to_pylist())

    def support(self) -> np.ndarray:
        """Count the pages in this partition that contain the n-gram starting at each position."""
        order, intervals = prefix_doubling_sort(
            self._tokens.indices.to_numpy(), self._width
        )
        is_valid = self._fits[order]
        order = order[is_valid]
        intervals = intervals[is_valid]
        support = np.zeros(len(self._tokens), np.int64)
        support[order] = self.pages_with(order, intervals)[intervals]
        return support

    def pages_with(
        self, positions: np.ndarray, ngram_ids: np.ndarray, min_length: int = 0
    ) -> np.ndarray:
        """Count distinct pages per n-gram id, given the positions where each occurs."""
        pairs = np.sort(ngram_ids * len(self._offsets) + self._page_of[positions])
        return np.bincount(
            pairs[run_starts(pairs)] // len(self._offsets), minlength=min_length
        )

    @cached_property
    def _token_hashes(self) -> np.ndarray:
        vocab = self._tokens.dictionary.cast(pa.large_binary()).to_numpy(
            zero_copy_only=False
        )
        vocab_hashes = np.fromiter(
            map(xxhash.xxh3_64_intdigest, vocab), np.uint64, len(vocab)
        )
        return np.pad(
            vocab_hashes[self._tokens.indices.to_numpy()], (0, self._width - 1)
        )

    def hashes(self) -> np.ndarray:
        """Hash the n-gram starting at each position. Hashes are consistent across partitions."""
        return window_hashes(self._token_hashes, self._width).view(np.int64)

    def seeds(self) -> np.ndarray:
        """Return the seed of the n-gram starting at each position."""
        seed_width = min(_SEED_TOKENS, self._width)
        seed_hashes = window_hashes(self._token_hashes, seed_width).view(np.int64)
        return _sliding_reduce(np.minimum, seed_hashes, self._width - seed_width + 1)

    def distinct_seeds(self) -> np.ndarray:
        seeds = np.sort(self.seeds()[self._fits])
        return seeds[run_starts(seeds)]

    def runs_of(self, seeds: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
        """Return hashes and page counts of the n-grams whose seed's low 32 bits are in ``seeds``."""
        matches_seed = pc.is_in(self.seeds().astype(np.int32), pa.array(seeds))
        positions = np.flatnonzero(
            matches_seed.to_numpy(zero_copy_only=False) & self._fits
        )
        ngram_hashes, ngram_ids = np.unique(
            self.hashes()[positions], return_inverse=True
        )
        return ngram_hashes, self.pages_with(positions, ngram_ids, len(ngram_hashes))

    def find(self, ngram_hashes: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
        """Return the start positions of matching n-grams and their indices in ``ngram_hashes``."""
        ngram_ids = (
            pc.index_in(self.hashes(), pa.array(ngram_hashes)).fill_null(-1).to_numpy()
        )
        positions = np.flatnonzero((ngram_ids >= 0) & self._fits)
        return positions, ngram_ids[positions].astype(np.int64)

    def count_per_page(self, mask: np.ndarray) -> np.ndarray:
        return np.diff(lengths_to_offsets(mask)[self._offsets])

    def main_texts(
        self, ngram_support: np.ndarray, rules: BoilerplateRules
    ) -> pa.Array:
        """Extract each page's main text, given the host-wide n-gram support at each position."""
        layouts = [np.frombuffer(buffer, "<i4") for buffer in self._layouts]
        page_idx = parent_indices(
            lengths_to_offsets(
                [len(layout) // len(Blocks._fields) for layout in layouts]
            )
        )
        blocks = Blocks(*np.concatenate(layouts).reshape(-1, len(Blocks._fields)).T)
        starts = blocks.first + self._offsets[page_idx]
        word_counts = blocks.words

        # A block's support is that of the n-grams covering the majority of its words.
        token_support = _sliding_reduce(
            np.maximum, np.pad(ngram_support, (self._width - 1, 0)), self._width
        )
        block_support = _majority_support(
            token_support[ranges(starts, word_counts)], word_counts
        )

        cumulative_repeats = lengths_to_offsets(ngram_support >= rules.repeat_pages)
        follows_repeat = (
            cumulative_repeats[starts] > cumulative_repeats[self._offsets[page_idx]]
        )
        keep_mask = _main_block_mask(
            page_idx, blocks, np.maximum(block_support, 1), follows_repeat, rules
        )
        sizes = np.bincount(page_idx[keep_mask], word_counts[keep_mask], len(layouts))
        tokens = self._tokens.take(
            ranges(starts[keep_mask], word_counts[keep_mask])
        ).cast(pa.string())
        return pc.binary_join(
            pa.ListArray.from_arrays(lengths_to_offsets(sizes), tokens), " "
        )


def _sliding_reduce(reducer: np.ufunc, values: np.ndarray, width: int) -> np.ndarray:
    """Compute the minimum or maximum of each sliding window of ``width`` values."""
    for step in doubling_steps(width):
        values = reducer(values[:-step], values[step:])
    return values


def _majority_support(counts: np.ndarray, group_sizes: np.ndarray) -> np.ndarray:
    """Return the lower median count of each consecutive group, or 0 for an empty group.

    This is the highest count that more than half of the group reaches.
    """
    offsets = lengths_to_offsets(group_sizes)
    base = counts.max(initial=0) + 1
    sorted_keys = np.append(np.sort(parent_indices(offsets) * base + counts), 0)
    return (
        sorted_keys[np.where(group_sizes, offsets[:-1] + (group_sizes - 1) // 2, -1)]
        % base
    )


def _main_block_mask(
    page_idx: np.ndarray,
    blocks: Blocks,
    support: np.ndarray,
    follows_repeat: np.ndarray,
    rules: BoilerplateRules,
) -> np.ndarray:
    """Return a mask of main-text blocks, given each block's support; see :class:`BoilerplateRules`."""
    _, words, link_words, zone, container, part, suspect, title = blocks
    block_idx = np.arange(len(page_idx))
    in_article = zone == ARTICLE

    def max_over_page(values: np.ndarray) -> np.ndarray:
        maxima = np.zeros(page_idx.max(initial=0) + 1, values.dtype)
        np.maximum.at(maxima, page_idx, values)
        return maxima[page_idx]

    def find_first_on_page(mask: np.ndarray) -> np.ndarray:
        return len(page_idx) - max_over_page((len(page_idx) - block_idx) * mask)

    def sum_over_element(element: np.ndarray, values: np.ndarray) -> np.ndarray:
        _, group_ids = np.unique(page_idx << 32 | element, return_inverse=True)
        return np.bincount(group_ids, values)[group_ids]

    prose_words = words * ((zone != CHROME) & (in_article | (2 * link_words <= words)))
    unrepeated_words = prose_words * (support < rules.repeat_pages)
    has_long_prose = sum_over_element(container, unrepeated_words) >= rules.prose_words
    markup_weight = _ZONE_WEIGHT ** (zone - _NAME_ZONES * (part > 0)) * (
        prose_words > 0
    )
    trusted_weight = markup_weight * (in_article | (part == 0))
    is_candidate = has_long_prose | (trusted_weight > 0) & (
        trusted_weight == max_over_page(trusted_weight)
    )
    score = (
        is_candidate
        * markup_weight
        * sum_over_element(
            container, prose_words / np.where(in_article, 1, support**0.5)
        )
    )
    best_idx = find_first_on_page(score == max_over_page(score))

    in_core = (score > 0) & (container == container[best_idx])
    in_allowed_part = (
        (part == 0) | (part == part[best_idx]) | (has_long_prose & in_article)
    )
    is_eligible = (
        (score[best_idx] > 0)
        & (prose_words > 0)
        & (zone >= zone[best_idx])
        & in_allowed_part
    )

    # A duplicated article's title repeats with its core, whereas boilerplate is on other pages too.
    core_sizes = np.bincount(page_idx, prose_words * in_core).astype(np.int64)
    core_support = _majority_support(
        np.repeat(support, prose_words * in_core), core_sizes
    )[page_idx]
    is_repeated = support >= rules.repeat_pages * core_support
    is_template = is_repeated & (support >= rules.template_pages) & ~in_article
    keep_mask = is_eligible & ~np.where(
        in_core & (suspect <= suspect[best_idx]), is_template, is_repeated
    )

    # Without article markup, the main text ends at the first template block after the core. If the core
    # has its own title and follows repeated content, short text around it is treated as template fields.
    last_core_idx = max_over_page(block_idx * (in_core & keep_mask))
    has_templated_layout = (title[best_idx] > 0) & follows_repeat[best_idx]
    is_template_field = (
        has_templated_layout
        & ((block_idx < best_idx) | (block_idx > last_core_idx))
        & ~has_long_prose
    )
    return keep_mask & (
        (block_idx < find_first_on_page(is_template & (block_idx > last_core_idx)))
        & ~is_template_field
        | in_article
    )
