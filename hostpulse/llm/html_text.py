"""Extract the main text of web pages by removing the template shared by a host's pages.

Each page is tokenised into words, with a markup token on either side of every block. A host's token streams are
concatenated and suffix-sorted to find long token runs (n-grams) repeated across pages. Blocks covered by these runs are
removed as the host's template, and unique content is kept. Markup hints (:mod:`hostpulse.llm.html_blocks`) handle
boilerplate that does not repeat, such as rotating adverts and reader comments.

Runs are counted per host, and over the distinct pages of each of its *sections* (URL directories). A section is
partitioned into *cohorts*, each with its own suffix array. Each cohort emits as candidates the runs that reach half the
support threshold locally (following Savasere et al., 1995). A run that meets the threshold for a host or section gets
at least half of that support from such cohorts, so only candidates that satisfy this are then counted in all cohorts.
The result is the same as with a single suffix array for the host.
"""

from __future__ import annotations

from collections import Counter
from dataclasses import dataclass
from functools import partial

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
import xxhash
from pyspark import TaskContext
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.pandas.group_ops import PandasCogroupedOps

from hostpulse.llm.arrays import (
    Batches,
    split_batches,
    sizes_to_offsets,
    ngram_hashes,
    to_bytes_list,
    runs,
)
from hostpulse.llm.html_blocks import ARTICLE, PLAIN, TITLE_RANK, Block, extract_blocks
from hostpulse.llm.suffixes import group_equal_windows
from hostpulse.llm.tables import valid_utf8_text, materialize
from hostpulse.operators.joins import GroupStats
from hostpulse.session import ddl_to_arrow_schema, repartition_small_scan

_BLOCK_BYTES = 2 << 20
_COHORT_BYTES = 4 << 20
# In a smaller cohort, runs that occur on a single page would become candidates.
_MIN_COHORT_PAGES = 16
# Text shorter than this next to a title is treated as a byline, not the article body.
_MIN_BODY_BYTES = 150
_HOST_PATTERN = r"^\s*(?:[A-Za-z][\w+.-]*:)?//(?:[^/?#]*@)?(\[[^\]]*\]|[^/?#:\s]*)"
_DIRECTORY_PATTERN = r"^[^/?#]*//[^/?#]*(/[^?#]*)/[^/?#]"
_SECTION_COLUMNS = ("host", "host_pages", "section", "section_pages", "cohorts")
# A scope is a host or a section. A section's pages are identified by ``html_hash``, so duplicates count once.
_COUNTS_SCHEMA = "scope long, scope_pages long, run long, pages long, html_hash long"
_PARSED_SCHEMA = (
    f"page_id long, url string, {' long, '.join(_SECTION_COLUMNS)} long, html_hash long, lot long, "
    "text array<string>, path array<long>, style array<long>, joint array<int>, rank array<byte>, zone array<byte>"
)


@dataclass(frozen=True)
class TemplateRule:
    """A block is template text if frequent runs of ``run_tokens`` tokens cover at least ``coverage`` of its words.

    A run is frequent if it occurs on ``common_share`` of the host's pages, and on at least two. Articles are reposted
    and quote each other, so inside an article the threshold is ``site_wide_share``. An article declared in the markup
    is kept intact unless the host has at least ``site_wide_pages`` pages.

    The same thresholds apply to each section's distinct pages. A directory with fewer than ``section_pages`` distinct
    pages is pooled with the other small ones under its top-level directory or, failing that, its host.
    """

    run_tokens: int = 6
    coverage: float = 0.7
    common_share: float = 0.3
    site_wide_share: float = 0.9
    site_wide_pages: int = 5
    section_pages: int = 8


DEFAULT_RULE = TemplateRule()


def _parse_pages(batches: Batches, layout: pa.Schema) -> Batches:
    """Parse pages into blocks and add a salt (``lot``) that differs between duplicates but ignores row order."""
    partition_id = TaskContext.get().partitionId()
    occurrences = Counter()

    def generate_salt(page_hash: int) -> int:
        occurrences[page_hash] += 1
        return (
            xxhash.xxh3_64_intdigest(
                b"%d %d %d" % (page_hash, partition_id, occurrences[page_hash])
            )
            >> 1
        )

    for batch in split_batches(batches, "html", _BLOCK_BYTES):
        salts = list(map(generate_salt, batch["page_hash"].to_pylist()))
        pages = [extract_blocks(html) for html in batch["html"].to_pylist()]
        fields = [
            [[block[field] for block in page] for page in pages]
            for field in range(len(Block._fields))
        ]
        yield pa.record_batch(
            [*batch.drop_columns(["page_hash", "html"]).columns, salts, *fields],
            schema=layout,
        )


def _find_article_blocks(
    sizes: np.ndarray, shared_depths: np.ndarray, ranks: np.ndarray
) -> np.ndarray:
    """Flag the blocks of the smallest element holding a page's top heading and half its unique text (all if none)."""
    title_idx = int(np.argmax(ranks * (sizes > 0)))
    before = np.minimum.accumulate(shared_depths[title_idx:0:-1])[::-1]
    after = np.minimum.accumulate(shared_depths[title_idx + 1 :])
    shared_ancestors = np.concatenate([before, [shared_depths.max() + 1], after])
    nearest_first = np.argsort(-shared_ancestors, kind="stable")
    has_enough_text = np.cumsum(sizes[nearest_first]) >= max(
        sizes.sum() / 2, sizes[title_idx] + _MIN_BODY_BYTES
    )
    found = ranks[title_idx] and sizes[title_idx] and has_enough_text.any()
    return shared_ancestors >= (
        shared_ancestors[nearest_first[has_enough_text.argmax()]] if found else 0
    )


class _Cohort:
    """Concatenated token streams for a subset of a host's pages. ``run_hashes[i]`` hashes the run at token ``i``."""

    def __init__(self, pages: pa.Table, rule: TemplateRule) -> None:
        self.pages, self.rule = pages, rule
        texts = pages["text"].combine_chunks()
        self.texts = texts.flatten()
        self.page_of_block = pc.list_parent_indices(texts).to_numpy()
        words = pc.ascii_split_whitespace(self.texts)
        self.block_bounds = sizes_to_offsets(words.value_lengths().to_numpy() + 2)
        self.page_bounds = self.block_bounds[
            sizes_to_offsets(texts.value_lengths().to_numpy())
        ]

        vocabulary = words.flatten().dictionary_encode()
        paths, path_ids = np.unique(self._of_blocks("path"), return_inverse=True)
        self.symbols = np.full(self.block_bounds[-1], -1)
        self.symbols[self.block_bounds[:-1]] = self.symbols[
            self.block_bounds[1:] - 1
        ] = path_ids
        self.symbols[self.symbols < 0] = vocabulary.indices.to_numpy() + len(paths)
        word_hashes = np.fromiter(
            map(xxhash.xxh3_64_intdigest, to_bytes_list(vocabulary.dictionary)),
            np.uint64,
        )
        token_hashes = np.concatenate([paths.astype(np.uint64), word_hashes]).take(
            self.symbols
        )
        self.run_hashes = ngram_hashes(token_hashes, rule.run_tokens).view(np.int64)

    def nominate(self) -> pa.Table:
        """Use the suffix array to find candidate runs that reach half of ``common_share``, with their page counts."""
        host_pages, section_pages, num_cohorts = map(
            self._shared, ("host_pages", "section_pages", "cohorts")
        )
        starts, group_ids = group_equal_windows(
            self.symbols, self.page_bounds, self.rule.run_tokens
        )
        group_starts, group_sizes = runs(group_ids)
        effective_pages = min(len(self.pages), section_pages / num_cohorts)
        min_support = max(
            effective_pages * self.rule.common_share / 2,
            2 if len(self.pages) >= host_pages else 1,
        )
        is_frequent = np.repeat(group_sizes >= min_support, group_sizes)
        page_counts = self._page_counts(
            starts[is_frequent], group_ids[is_frequent], len(group_starts)
        )
        is_candidate = page_counts >= min_support
        candidates = self.run_hashes[starts[group_starts[is_candidate]]]
        return pa.concat_tables(
            self._counts(scope, candidates, page_counts[is_candidate])
            for scope in ("host", "section")
        )

    def count(self, candidates: pa.Table) -> pa.Table:
        """Return a page count for each host candidate, and the matching pages for each section candidate."""
        host_runs, section_runs = (
            candidates.filter(pc.field("of_host") == is_host)
            for is_host in (True, False)
        )
        host_counts = self._counts(
            "host",
            host_runs["run"].to_numpy(),
            self._page_counts(*self._find(host_runs), len(host_runs)),
        )
        run_indices, page_indices = self._sightings(*self._find(section_runs))
        matched_runs = section_runs["run"].to_numpy()[run_indices]
        html_hashes = self.pages["html_hash"].to_numpy()[page_indices]
        return pa.concat_tables(
            [
                host_counts,
                self._counts("section", matched_runs, html_hashes=html_hashes),
            ]
        )

    def extract(self, template: pa.Table) -> pa.Table:
        """Extract the text of each page's most article-like zone, excluding template blocks."""
        zones = self._of_blocks("zone")
        host_pages = self.pages["host_pages"].to_numpy()[self.page_of_block]
        common = self._covered(template)
        site_wide = self._covered(template.filter(template["site_wide"]))
        best_zones = np.full(len(self.pages), PLAIN)
        np.maximum.at(best_zones, self.page_of_block, zones)
        eligible = zones == best_zones[self.page_of_block]
        declared_article = zones == ARTICLE
        in_article = eligible & (
            declared_article
            | self._inferred_articles(eligible & ~declared_article & ~common)
        )
        keep_mask = (in_article & ~site_wide) | (
            declared_article & (host_pages < self.rule.site_wide_pages)
        )
        # A page with no unique text duplicates other pages, so fall back to the blocks that are not site-wide.
        host_wide = self._covered(
            template.filter(pc.field("site_wide") & pc.field("of_host"))
        )
        for fallback in (~site_wide, ~host_wide, declared_article):
            keep_mask |= (
                eligible
                & fallback
                & ~np.isin(self.page_of_block, self.page_of_block[keep_mask])
            )
        page_bounds = np.searchsorted(
            self.page_of_block[keep_mask], np.arange(len(self.pages) + 1)
        )
        texts = pc.binary_join(
            pa.ListArray.from_arrays(
                page_bounds, self.texts.filter(keep_mask).cast(pa.string())
            ),
            "\n\n",
        )
        return self.pages.select(["page_id", "url"]).append_column("text", texts)

    def _inferred_articles(self, is_unique: np.ndarray) -> np.ndarray:
        """Flag blocks styled like the article element's unique blocks, if they are also unique or inside it."""
        styles, shared_depths, ranks = map(self._of_blocks, ("style", "joint", "rank"))
        sizes = pc.binary_length(self.texts).to_numpy() * is_unique
        inferred = np.zeros(len(is_unique), bool)
        for page_idx in np.unique(self.page_of_block[is_unique]):
            page = slice(*np.searchsorted(self.page_of_block, [page_idx, page_idx + 1]))
            in_article = _find_article_blocks(
                sizes[page], shared_depths[page], ranks[page]
            )
            same_style = np.isin(
                styles[page], styles[page][in_article & is_unique[page]]
            )
            inferred[page] = (same_style & (in_article | is_unique[page])) | (
                in_article & (ranks[page] == TITLE_RANK)
            )
        return inferred

    def _of_blocks(self, field: str) -> np.ndarray:
        return pc.list_flatten(self.pages[field]).to_numpy()

    def _shared(self, column: str) -> int:
        return self.pages[column][0].as_py() if len(self.pages) else 0

    def _counts(
        self,
        scope: str,
        run_hashes: np.ndarray,
        page_counts: np.ndarray | None = None,
        html_hashes: np.ndarray | None = None,
    ) -> pa.Table:
        """Build a ``_COUNTS_SCHEMA`` table, with no rows for an empty cohort or a scope too small to compare."""
        scope_pages = self._shared(f"{scope}_pages")
        num_rows = (
            len(run_hashes)
            if scope_pages >= (2 if scope == "host" else self.rule.section_pages)
            else 0
        )
        columns = [
            np.full(num_rows, self._shared(scope)),
            np.full(num_rows, scope_pages),
            run_hashes,
            page_counts,
            html_hashes,
        ]
        arrays = [
            pa.nulls(num_rows, pa.int64()) if values is None else values[:num_rows]
            for values in columns
        ]
        return pa.table(arrays, ["scope", "scope_pages", "run", "pages", "html_hash"])

    def _page_of(self, positions: np.ndarray) -> np.ndarray:
        return np.searchsorted(self.page_bounds, positions, "right") - 1

    def _sightings(
        self, starts: np.ndarray, run_indices: np.ndarray
    ) -> tuple[np.ndarray, np.ndarray]:
        """Return the distinct (run index, page index) pairs."""
        pair_keys = np.sort(run_indices * len(self.pages) + self._page_of(starts))
        return np.divmod(pair_keys[runs(pair_keys)[0]], len(self.pages))

    def _page_counts(
        self, starts: np.ndarray, run_indices: np.ndarray, run_count: int
    ) -> np.ndarray:
        return np.bincount(self._sightings(starts, run_indices)[0], minlength=run_count)

    def _find(self, run_table: pa.Table) -> tuple[np.ndarray, np.ndarray]:
        """Return the start position and ``run_table`` index of each run occurrence that lies within one page."""
        run_indices = (
            pc.index_in(pa.array(self.run_hashes), run_table["run"])
            .fill_null(-1)
            .to_numpy()
        )
        starts = np.flatnonzero(run_indices >= 0)
        starts = starts[
            starts + self.rule.run_tokens <= self.page_bounds[self._page_of(starts) + 1]
        ]
        return starts, run_indices[starts].astype(np.int64)

    def _covered(self, run_table: pa.Table) -> np.ndarray:
        covered = np.zeros(len(self.symbols), np.int32)
        if len(run_table):
            covered[
                self._find(run_table)[0][:, None] + np.arange(self.rule.run_tokens)
            ] = 1
        covered[self.block_bounds[:-1]] = covered[self.block_bounds[1:] - 1] = 0
        word_counts = np.diff(self.block_bounds) - 2
        return (
            np.add.reduceat(covered, self.block_bounds[:-1])
            >= self.rule.coverage * word_counts
        )


def _with_url_parts(pages: DataFrame) -> DataFrame:
    """Add hashed ``host``, ``directory`` and ``top`` (top-level directory) columns, ignoring date and id segments."""
    url = F.col("url").cast("string")
    hostname = F.lower(F.regexp_extract(url, _HOST_PATTERN, 1))
    directory = F.regexp_replace(
        F.regexp_extract(url, _DIRECTORY_PATTERN, 1), r"(?<=.)/[\d-]+(?=/|$)", ""
    )
    projected = repartition_small_scan(
        pages.select(
            F.col("page_id").cast("long").alias("page_id"), url, valid_utf8_text("html")
        )
    )
    page_hash = F.xxhash64("page_id", "url", "html")
    return projected.withColumns(
        {
            "host": F.when(hostname != "", F.xxhash64(hostname)).otherwise(page_hash),
            "top": F.xxhash64(F.substring_index(directory, "/", 2)),
            "directory": F.xxhash64(directory),
            "page_hash": page_hash,
            "html_hash": F.xxhash64("html"),
        }
    )


def _build_directory_sections(
    pages: DataFrame, cohort_pages: int, rule: TemplateRule
) -> DataFrame:
    """Compute the ``_SECTION_COLUMNS`` for every ``directory``."""
    size_aggs = F.count("*").alias("copies"), F.sum(F.octet_length("html")).alias(
        "bytes"
    )
    distinct_pages = materialize(
        _with_url_parts(pages)
        .groupBy("host", "top", "directory", "html_hash")
        .agg(*size_aggs)
    )
    with_section = distinct_pages.withColumn("section", F.xxhash64("host"))
    for level in ("top", "directory"):
        section_flags = distinct_pages.groupBy("host", level).agg(
            (F.count_distinct("html_hash") >= rule.section_pages).alias("own")
        )
        section = F.when(F.col("own"), F.xxhash64("host", level)).otherwise(
            F.col("section")
        )
        with_section = (
            with_section.join(section_flags, ["host", level])
            .withColumn("section", section)
            .drop("own")
        )
    target_cohorts = F.greatest(
        F.sum("copies") / cohort_pages, F.sum("bytes") / _COHORT_BYTES
    )
    sections = with_section.groupBy("section").agg(
        F.ceil(F.least(target_cohorts, F.sum("copies") / _MIN_COHORT_PAGES)).alias(
            "cohorts"
        ),
        F.count_distinct("html_hash").alias("section_pages"),
    )
    all_identical = F.min("html_hash") == F.max("html_hash")
    hosts = distinct_pages.groupBy("host").agg(
        F.when(all_identical, 1).otherwise(F.sum("copies")).alias("host_pages")
    )
    return materialize(
        with_section.select("host", "directory", "section")
        .distinct()
        .join(sections, "section")
        .join(hosts, "host")
    )


def _assign_cohorts(
    pages: DataFrame, cohort_pages: int, directories: DataFrame | None = None
) -> DataFrame:
    """Parse pages, add the ``_SECTION_COLUMNS`` and assign each page to a ``cohort`` within its section."""
    if directories is None:
        directories = _build_directory_sections(pages, cohort_pages, DEFAULT_RULE)
    with_stats = GroupStats.of(
        directories, ["host", "directory"], weight="cohorts"
    ).join(_with_url_parts(pages))
    projected = with_stats.select(
        "page_id", "url", *_SECTION_COLUMNS, "html_hash", "page_hash", "html"
    )
    parsed = projected.mapInArrow(
        partial(_parse_pages, layout=ddl_to_arrow_schema(_PARSED_SCHEMA)),
        _PARSED_SCHEMA,
    )
    return parsed.withColumn("cohort", F.pmod("lot", "cohorts")).drop("lot")


def extract_main_text(
    pages: DataFrame, rule: TemplateRule = DEFAULT_RULE, cohort_pages: int = 256
) -> DataFrame:
    """Return each row's ``page_id``, ``url`` and ``text`` (article blocks in document order, joined by blank lines).

    Null or empty HTML and template-only pages produce empty text. A page with no host in its URL, or the only page on
    its host, is classified by markup alone. Duplicate rows get the same text, and a host whose pages are all identical
    has no template. ``cohort_pages`` bounds how many pages are suffix-sorted together and never changes the result.
    """
    directories = _build_directory_sections(pages, cohort_pages, rule)
    cohorts = _assign_cohorts(pages, cohort_pages, directories).groupBy(
        "section", "cohort"
    )
    scope_sections = directories.selectExpr(
        "explode(array(host, section)) AS scope",
        "section AS member",
        "cohorts AS parts",
    )

    def cogroup_with_cohorts(scoped_runs: DataFrame) -> PandasCogroupedOps:
        replicated = scoped_runs.join(scope_sections.distinct(), "scope").selectExpr(
            "*", "scope != member AS of_host", "explode(sequence(0, parts - 1)) AS part"
        )
        return cohorts.cogroup(replicated.groupBy("member", "part"))

    support = F.col("pages") / F.col("scope_pages")
    group_keys = ("scope", "scope_pages", "run")
    candidate_runs = (
        cohorts.applyInArrow(
            lambda page_table: _Cohort(page_table, rule).nominate(), _COUNTS_SCHEMA
        )
        .groupBy(*group_keys)
        .agg(F.sum("pages").alias("pages"))
        .where(support >= rule.common_share / 2)
    )
    template = (
        cogroup_with_cohorts(candidate_runs)
        .applyInArrow(
            lambda page_table, candidates: _Cohort(page_table, rule).count(candidates),
            _COUNTS_SCHEMA,
        )
        .groupBy(*group_keys)
        .agg(F.coalesce(F.sum("pages"), F.count_distinct("html_hash")).alias("pages"))
        .where((support >= rule.common_share) & (F.col("pages") >= 2))
        .withColumn("site_wide", support >= rule.site_wide_share)
    )
    return cogroup_with_cohorts(template).applyInArrow(
        lambda page_table, run_table: _Cohort(page_table, rule).extract(run_table),
        "page_id long, url string, text string",
    )
