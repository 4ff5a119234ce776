"""Main text of web pages: markup roles, and runs of words that a host repeats.

Pages are parsed into blocks of text.  Blocks that the markup itself marks as menus,
footers, forms, adverts, comments and the like are left out.  For the rest, the word
streams of a host's pages are put one after another and their suffixes sorted, so that runs
of words found on several distinct pages come to stand side by side.  Blocks mostly covered
by such runs are the host's boilerplate; blocks of unique runs are the text.

The pages of a large host are dealt into groups.  A run on a tenth of all pages is on a tenth
of the pages of one group at least, so groups name such runs first.  Those are then counted in
every group, and the sums over the host decide.
"""

from __future__ import annotations

import hashlib
import re
from collections.abc import Iterator
from html.parser import HTMLParser

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from tracelab.llm import words
from tracelab.llm.storage import stored

VOID = set("area base br col embed hr img input link meta source track wbr".split())
INLINE = set("a abbr acronym b bdi bdo big cite code data del dfn em font i ins kbd label mark q rp rt "
             "ruby s samp small span strike strong sub sup time tt u var wbr".split())
# Elements that never hold main text.
SKIPPED = set("aside button canvas dialog footer form head iframe menu nav noscript object script select "
              "style svg template textarea title".split())
# Words in class, id or role that mark the same; compared with whole words of the attribute.
MARKS = set("ad ads advert advertisement advertising adverts alert banner breadcrumb breadcrumbs comment comments "
            "consent cookie cookies disqus footer masthead menu modal nav navbar navigation newsletter notice "
            "notices popup promo promoted related replies reply respond share sharing sidebar signup social "
            "sponsor sponsored subscribe toolbar widget".split())

# Elements that hold a passage of text themselves.  Names such as "share-price" describe what it
# says, so only names made of marking words alone rule one out, and its id never does.
PASSAGES = set("blockquote dd dt figcaption h1 h2 h3 h4 h5 h6 p pre".split())

# HTML lets these end tags be left out: a start tag ends the open elements named first, unless
# one of those named second stands between.
CELLS = set("td th".split())
ROWS = set("tbody tfoot thead tr".split())
ENDED = {"li": ({"li"}, {"ol", "ul", "menu"}), "option": ({"option"}, {"select", "datalist"}),
         **dict.fromkeys(("dt", "dd"), ({"dt", "dd"}, {"dl"})),
         **dict.fromkeys(CELLS, (CELLS, {"table"})),
         "tr": (CELLS | {"tr"}, {"table"}),
         **dict.fromkeys(ROWS - {"tr"}, (CELLS | ROWS, {"table"}))}
# A paragraph is ended by the next element of these.
ENDS_PARAGRAPH = set("address article aside blockquote dd details div dl dt fieldset figcaption figure footer form "
                     "h1 h2 h3 h4 h5 h6 header hr li main menu nav ol p pre section table ul".split())
PARAGRAPH_SCOPE = set("button caption object table td template th".split())

# Shortest repeated run, as a power of two of its words.
RUN_POWER = 3
# Pages of one host whose streams are sorted together.
GROUP_PAGES = 500
# Outside marked main text, what stands on one page of this many is boilerplate.
LOOSE = 10

_STEP = np.uint64(0xD6E8FEB86659FD93)


class _Blocks(HTMLParser):
    """Collects blocks of text with a flag for those inside an article or main element."""

    def __init__(self) -> None:
        super().__init__(convert_charrefs=True)
        self.open: list[tuple[str, bool, bool]] = []
        self.part: list[str] = []
        self.blocks: list[str] = []
        self.main: list[bool] = []

    def state(self) -> tuple[bool, bool]:
        return self.open[-1][1:] if self.open else (False, False)

    def flush(self) -> None:
        text = " ".join("".join(self.part).split())
        self.part = []
        if text:
            self.blocks.append(text)
            self.main.append(self.state()[1])

    def end_open(self, ended: set[str], scope: set[str]) -> None:
        """Close the outermost open element of ``ended`` that stands within ``scope``."""
        at = None
        for i in range(len(self.open) - 1, -1, -1):
            if self.open[i][0] in scope:
                break
            if self.open[i][0] in ended:
                at = i
        if at is not None:
            del self.open[at:]

    def handle_starttag(self, tag: str, attrs: list[tuple[str, str | None]]) -> None:
        if tag not in INLINE and tag != "br":
            if tag in ("td", "th"):
                self.part.append(" ")
            else:
                self.flush()
        if tag == "br":
            self.part.append(" ")
        if tag in ENDS_PARAGRAPH:
            self.end_open({"p"}, PARAGRAPH_SCOPE)
        if tag in ENDED:
            self.end_open(*ENDED[tag])
        if tag in VOID:
            return
        skipped, main = self.state()
        values = {k: v or "" for k, v in attrs}
        if tag in PASSAGES:
            names = f"{values.get('class', '')} {values.get('role', '')}".lower().split()
            marked = any(MARKS.issuperset(parts) for n in names if (parts := re.findall("[a-z]+", n)))
        else:
            names = " ".join(values.get(k, "") for k in ("class", "id", "role")).lower()
            marked = not MARKS.isdisjoint(re.findall("[a-z]+", names))
        hidden = "hidden" in values or re.search(r"display\s*:\s*none", values.get("style", ""))
        skipped = bool(skipped or tag in SKIPPED or hidden or (tag == "header" and not main)
                       or (tag not in ("html", "body", "article", "main") and marked))
        self.open.append((tag, skipped, main or tag in ("article", "main") or "main" in values.get("role", "")))

    def handle_endtag(self, tag: str) -> None:
        if tag not in INLINE and tag not in VOID and tag not in ("td", "th"):
            self.flush()
        for i in range(len(self.open) - 1, -1, -1):
            if self.open[i][0] == tag:
                del self.open[i:]
                break

    def handle_data(self, data: str) -> None:
        if not self.state()[0]:
            self.part.append(data)


def blocks(html: str | None) -> tuple[list[str], list[bool]]:
    """Blocks of text that the markup does not rule out, and whether each is marked as main text."""
    parser = _Blocks()
    parser.feed(html or "")
    parser.close()
    parser.flush()
    return parser.blocks, parser.main


def repeated_words(tokens: np.ndarray, pages: np.ndarray) -> np.ndarray:
    """For each word, the most distinct pages that share a run of 2**RUN_POWER words around it.

    Suffixes of the joined streams are sorted by prefix doubling, up to the length of the
    shortest run that counts; equal neighbours then share a run.
    """
    rank = np.unique(tokens, return_inverse=True)[1].astype(np.int64)
    length = 1
    for _ in range(RUN_POWER):
        after = np.full(len(rank), -1, np.int64)
        after[:-length] = rank[length:]
        rank = np.unique(rank * (len(rank) + 1) + after + 1, return_inverse=True)[1].astype(np.int64)
        length *= 2
    whole = _whole_runs(pages)
    both = np.unique(rank[whole] * (pages.max() + 1) + pages[whole])
    return _most_around(np.bincount(both // (pages.max() + 1), minlength=len(rank))[rank] * whole)


def _whole_runs(pages: np.ndarray) -> np.ndarray:
    """Whether the run from each word ends on the same page; others belong to neither page."""
    length = 1 << RUN_POWER
    whole = np.zeros(len(pages), bool)
    whole[:max(len(pages) - length + 1, 0)] = pages[:len(pages) - length + 1] == pages[length - 1:]
    return whole


def _most_around(sharing: np.ndarray) -> np.ndarray:
    """For each word, the highest number among the runs that hold it."""
    most = sharing.copy()
    for k in range(1, 1 << RUN_POWER):
        most[k:] = np.maximum(most[k:], sharing[:-k])
    return most


def _run_names(tokens: np.ndarray) -> np.ndarray:
    """A number for the run from each word that is the same in every group of pages."""
    names = tokens
    for power in range(RUN_POWER):
        after = np.zeros_like(names)
        after[:-(1 << power)] = names[1 << power:]
        names = words.mix(names * _STEP + after)
    return names.view(np.int64)


def _run_counts(pages: pa.Table) -> tuple[np.ndarray, np.ndarray, int]:
    """Runs of a group's pages, the pages that hold each, and the number of pages.

    Only pages marked as ``counted`` take part, and those with equal blocks count as one.
    """
    pages = pages.filter(pages["counted"])
    first = np.unique(pages["content"].to_numpy(), return_index=True)[1]
    texts = pc.binary_join(pages["blocks"].take(pa.array(first)).combine_chunks(), "\n")
    found = [np.zeros(0, np.int64)]
    for _, _, hashes, bounds in words.hashed_texts(texts, False):
        page = np.repeat(np.arange(len(bounds) - 1), np.diff(bounds))
        whole = _whole_runs(page)
        names, page = _run_names(hashes)[whole], page[whole]
        order = np.lexsort((page, names))
        names, page = names[order], page[order]
        new = np.ones(len(names), bool)
        new[1:] = (names[1:] != names[:-1]) | (page[1:] != page[:-1])
        found.append(names[new])
    return *np.unique(np.concatenate(found), return_counts=True), len(first)


def _main_texts(pages: list[tuple[list[str], list[bool]]],
                repeated: tuple[np.ndarray, np.ndarray, int] | None = None) -> list[str]:
    """Texts of one group of pages of a host, without the blocks that the host repeats.

    Pages with equal blocks count as one page, so copies of an article do not turn it into
    boilerplate.  ``repeated`` has the runs that the whole host repeats, in order, the pages that
    hold each and the number of the host's pages; without it, the group is the whole host.
    """
    seen: dict[tuple[str, ...], int] = {}
    for own, _ in pages:
        seen.setdefault(tuple(own), len(seen))
    flat = [b for own in seen for b in own]
    if not flat:
        return [""] * len(pages)
    data = "\n".join(flat).encode()
    hashes, starts, _ = words.hash_words(data, lower=False)
    cuts = np.searchsorted(starts, np.append(0, np.cumsum([len(b.encode()) + 1 for b in flat])))
    owner = np.repeat(np.arange(len(seen)), [len(own) for own in seen])
    page, total = np.repeat(owner, np.diff(cuts)), len(seen)
    if not len(hashes):
        shared = hashes
    elif repeated is None:
        shared = repeated_words(hashes, page)
    else:
        runs, counts, total = repeated
        names = _run_names(hashes)
        at = np.minimum(np.searchsorted(runs, names), len(runs) - 1)
        shared = _most_around(np.where(_whole_runs(page) & (runs[at] == names), counts[at], 0))
    # Outside marked main text, a tenth of the pages is enough; inside it, only what stands on
    # most pages of a host is boilerplate and not a quotation.
    loose, strict = max(2, total / LOOSE), max(10, total / 2)
    first = dict(zip(seen, np.append(0, np.cumsum([len(own) for own in seen]))))
    texts = []
    for own, main in pages:
        at, kept = int(first[tuple(own)]), []
        for i, (block, is_main) in enumerate(zip(own, main)):
            run = shared[cuts[at + i]:cuts[at + i + 1]]
            if not len(run) or 2 * np.count_nonzero(run >= (strict if is_main else loose)) <= len(run):
                kept.append(block)
        texts.append("\n".join(kept))
    return texts


def main_texts(pages: DataFrame, key: str = "page_id", url: str = "url", html: str = "html") -> DataFrame:
    """Every page's main text, its blocks joined by line feeds.

    Character references are decoded and white space within a block becomes one space.
    Returns ``key``, ``url``, ``text`` (empty where a page has none, null html included)
    and ``n_chars``, its code points.  Pages without a readable host form one group.
    Hosts with more than ``GROUP_PAGES`` pages are cut into groups of about that many, so no host
    is gathered in one task; what such a host repeats is counted over all its groups.
    """
    host = F.coalesce(F.regexp_extract(F.lower(F.col(url)), r"^[a-z]+://([^/?#:]+)", 1), F.lit(""))
    large = stored(pages.select(host.alias("host")).groupBy("host").agg(F.count("*").alias("n"))
                   .where(F.col("n") > GROUP_PAGES)
                   .select("host", F.ceil(F.col("n") / GROUP_PAGES).alias("groups")), "hosts")
    kinds = {c: pages.schema[c].dataType.simpleString() for c in (key, url)}
    texts = f"key {kinds[key]}, url {kinds[url]}, text string, n_chars long"

    def parse(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        # Of equal pages in a task one is counted.  It goes where its content belongs, to meet
        # those of other tasks; the others are dealt evenly.
        seen: set[int] = set()
        for batch in batches:
            found = [blocks(x) for x in batch.column(2).to_pylist()]
            digests = [hashlib.blake2b("\n".join(b).encode(), digest_size=8).digest() for b, _ in found]
            content = [int.from_bytes(x, "big", signed=True) for x in digests]
            counted = []
            for at in zip(batch.column(3).to_pylist(), content):
                counted.append(at not in seen)
                seen.add(at)
            yield pa.RecordBatch.from_arrays(
                [batch.column(0), batch.column(1), pa.array([b for b, _ in found], pa.list_(pa.string())),
                 pa.array([m for _, m in found], pa.list_(pa.bool_())), batch.column(3), batch.column(4),
                 pa.array(content, pa.int64()), pa.array(counted, pa.bool_())],
                names=["key", "url", "blocks", "main", "host", "groups", "content", "counted"])

    def cleaned(table: pa.Table, repeated: tuple[np.ndarray, np.ndarray, int] | None) -> pa.Table:
        found = _main_texts(list(zip(table["blocks"].to_pylist(), table["main"].to_pylist())), repeated)
        return pa.table({"key": table["key"], "url": table["url"], "text": pa.array(found, pa.string()),
                         "n_chars": pa.array([len(t) for t in found], pa.int64())})

    def clean(table: pa.Table) -> pa.Table:
        return cleaned(table, None)

    def frequent(table: pa.Table) -> pa.Table:
        """Runs on a tenth of a group's pages, and a row without a run for the number of pages."""
        runs, counts, total = _run_counts(table)
        runs = runs[counts * LOOSE >= total]
        return pa.table({"host": pa.array([table["host"][0].as_py()] * (len(runs) + 1), pa.string()),
                         "run": pa.array([None, *runs.tolist()], pa.int64()),
                         "pages": pa.array([total] + [0] * len(runs), pa.int64())})

    def count(table: pa.Table, asked: pa.Table) -> pa.Table:
        """How many of a group's pages hold each of the runs asked for."""
        runs, counts, _ = _run_counts(table)
        wanted = np.isin(runs, asked["runs"].combine_chunks().flatten().to_numpy()) if len(asked) else runs < runs
        n = int(wanted.sum())
        first = asked.slice(0, 1).to_pylist() or [{"host": None, "pages": None}]
        return pa.table({"host": pa.array([first[0]["host"]] * n, pa.string()), "run": pa.array(runs[wanted]),
                         "n": pa.array(counts[wanted].astype(np.int64)),
                         "pages": pa.array([first[0]["pages"]] * n, pa.int64())})

    def clean_part(table: pa.Table, repeated: pa.Table) -> pa.Table:
        runs, counts, total = np.zeros(1, np.int64), np.zeros(1, np.int64), 0
        if len(repeated):
            runs, counts = (repeated[c].combine_chunks().flatten().to_numpy() for c in ("runs", "counts"))
            total = repeated["pages"][0].as_py()
        return cleaned(table, (runs, counts, total))

    def every_part(found: DataFrame) -> DataFrame:
        return found.join(large, "host").select(
            *found.columns, F.explode(F.expr("sequence(0L, groups - 1)")).alias("part"))

    def parsed(some: DataFrame) -> DataFrame:
        return some.select("key", "url", "html", "host", "groups").mapInArrow(
            parse, f"key {kinds[key]}, url {kinds[url]}, blocks array<string>, main array<boolean>, host string, "
                   "groups long, content long, counted boolean")

    named = pages.select(F.col(key).alias("key"), F.col(url).alias("url"), F.col(html).cast("string").alias("html"),
                         host.alias("host"))
    small = parsed(named.join(large, "host", "left_anti").withColumn("groups", F.lit(1).cast("long")))
    place = F.when(F.col("counted"), F.col("content")).otherwise(F.xxhash64("key", "url"))
    # The three steps below read the same shuffled pages, which Spark therefore makes once.
    parts = parsed(named.join(large, "host")).withColumn("part", F.pmod(place, "groups")).groupBy("host", "part")
    asked = (parts.applyInArrow(frequent, "host string, run long, pages long")
             .groupBy("host", "run").agg(F.sum("pages").alias("pages"))
             .groupBy("host").agg(F.collect_list("run").alias("runs"), F.sum("pages").alias("pages")))
    counts = (parts.cogroup(every_part(asked).groupBy("host", "part"))
              .applyInArrow(count, "host string, run long, n long, pages long")
              .groupBy("host", "run").agg(F.sum("n").alias("n"), F.max("pages").alias("pages"))
              .where(F.col("n") >= F.greatest(F.lit(2), F.col("pages") / LOOSE)))
    repeated = counts.groupBy("host").agg(
        F.array_sort(F.collect_list(F.struct("run", "n"))).alias("found"), F.max("pages").alias("pages")).select(
        "host", F.col("found.run").alias("runs"), F.col("found.n").alias("counts"), "pages")
    return (small.groupBy("host").applyInArrow(clean, texts)
            .union(parts.cogroup(every_part(repeated).groupBy("host", "part")).applyInArrow(clean_part, texts))
            .toDF(key, url, "text", "n_chars"))
