"""Main text of web pages by two-pass block rules.

A page is cut into blocks. The first pass decides blocks by where they stand,
their link density, length and stop-word density. The second gives each short or
otherwise ambiguous block the label of its nearest decided neighbours.
"""

from __future__ import annotations

import itertools
import re
from collections import Counter
from collections.abc import Iterator
from html.parser import HTMLParser

import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from cohortlens.llm.storage import prepare

# Elements that start and end a block; all others are part of the running text.
BLOCK_TAGS = set(
    "address article aside blockquote body caption center dd details dialog div dl dt fieldset figcaption figure footer form "
    "h1 h2 h3 h4 h5 h6 header hr html legend li main menu nav ol option p pre section summary table tbody td tfoot th thead tr ul".split())
HEADINGS = set("h1 h2 h3 h4 h5 h6".split())
# Elements whose text is never shown as part of a page.
SILENT_TAGS = set("head iframe math noembed noframes noscript object script select style svg template textarea title".split())
VOID_TAGS = set("area base br col embed hr img input link meta source track wbr".split())
# Elements around a main text.
FRAME_TAGS = set("aside button dialog footer form header menu nav".split())
# Words in class, id or role that mark such a frame, a notice, an advert or reader comments.
FRAME_WORDS = set(
    "ad ads advert advertisement advertising banner breadcrumb breadcrumbs comment comments consent cookie cookies disqus footer "
    "gdpr header masthead menu nav navbar navigation newsletter notice notification popup promo related replies share sharing "
    "sidebar social sponsor sponsored subscribe toolbar widget".split())
# Comments may be longer than what they are about.
COMMENT_WORDS = {"comment", "comments", "disqus", "replies"}
# Ends of a class name that say which part of a frame an element is, as in ad-slot or nav-links.
PART_WORDS = set(
    "area author bar block body bottom box button buttons center container content copy desktop dialog feed form grid group header heading "
    "icons inner item items label left link links list main meta mobile modal outer overlay page panel placeholder posts primary region right "
    "row secondary section signup slot stories text thread title top unit widget wrap wrapper zone".split())
# Before a word in a class name, these tell of the page, as in has-sidebar or no-comments, not of the element.
STATE_WORDS = {"has", "no", "with", "without"}
# Frequent function words of English, German, French and Spanish.
STOP_WORDS = set(
    "a an and are as at be by for from has have he in is it its not of on or that the they this to was were will with you "
    "auf aus das dem den der des die ein eine er es für im ist mit nicht sich sie sind und von zu "
    "au aux avec ce dans de du elle en est et il la le les mais ne par pas pour que qui se sur un une "
    "al como con del el los las lo más no para pero por su una y".split())

MOST_LINKED = 0.5
# So many linked blocks in a row are a menu, even inside an article; fewer may be its sources.
MENU_LINKS = 3
LONG_WORDS = 20
LEAST_STOP_WORDS = 0.25
# A frame with so much of the text beside comments and menus is a wrapper around the page.
WRAPPED = 0.75


# Letters of scripts that set no spaces between words.
_UNSPACED = re.compile("[\u0e00-\u0eff\u1000-\u109f\u1780-\u17ff\u3040-\u30ff\u3400-\u9fff\U00020000-\U0003ffff]")
_LATIN = re.compile("[a-z]")


def _named(name: str) -> str:
    """What a class name calls its element, so that a cookie-notice is a notice and a notice-period a period; empty if it tells of the page."""
    words = [w for w in re.split(r"[^a-z]+", name) if len(w) > 1]
    if not words or words[0] in STATE_WORDS:
        return ""
    while len(words) > 1 and words[-1] in PART_WORDS:
        words.pop()
    return words[-1]


class _Blocks(HTMLParser):
    """Collects (text, share of linked characters, frames around it, articles around it) per block.

    Frames and articles go by number. ``around`` has the frames around each article.
    """

    def __init__(self) -> None:
        super().__init__(convert_charrefs=True)
        self.blocks: list[tuple[str, float, frozenset[int], tuple[int, ...]]] = []
        self.open: list[tuple[str, frozenset[int], tuple[int, ...]]] = []  # element, frames and articles around it
        self.around: list[frozenset[int]] = []
        self.n_frames = 0
        self.fixed: set[int] = set()  # frames that never wrap a page
        self.silent = ""
        self.links = 0
        self.frames: frozenset[int] = frozenset()
        self.articles: tuple[int, ...] = ()
        self.text: list[str] = []
        self.linked = 0

    def flush(self) -> None:
        text = " ".join("".join(self.text).split())
        if text:
            # An article's headline is no menu where it links to the article itself.
            headline = self.articles and self.open[-1][0] in HEADINGS
            self.blocks.append((text, 0 if headline else self.linked / len(text), self.frames, self.articles))
        self.text, self.linked = [], 0

    def handle_starttag(self, tag: str, attrs: list[tuple[str, str | None]]) -> None:
        if self.silent:
            if tag != "body":
                return
            self.silent = ""  # a head that was never closed
        if tag in SILENT_TAGS:
            self.silent = tag
        elif tag == "br":
            self.text.append(" ")
        elif tag == "a":
            self.links = 1
        elif tag in BLOCK_TAGS or tag == "button":
            self.flush()
            self.links = 0
            marks = " ".join(v or "" for k, v in attrs if k in ("class", "id", "role")).lower()
            article = tag in ("article", "main") or "main" in marks.split()
            words = set(map(_named, marks.split()))
            tagged = tag in FRAME_TAGS and not (tag == "header" and self.articles)
            if tag not in VOID_TAGS and tag not in ("body", "html"):
                self.open.append((tag, self.frames, self.articles))
                if tagged or FRAME_WORDS & words:
                    self.n_frames += 1
                    self.frames |= {self.n_frames}
                    if tagged and tag != "form" or COMMENT_WORDS & words:
                        self.fixed.add(self.n_frames)
                elif article:
                    self.articles += (len(self.around),)
                    self.around.append(self.frames)

    def handle_startendtag(self, tag: str, attrs: list[tuple[str, str | None]]) -> None:
        self.handle_starttag(tag, attrs)  # HTML ignores the slash

    def handle_endtag(self, tag: str) -> None:
        if self.silent:
            self.silent = "" if tag == self.silent else self.silent
        elif tag == "a":
            self.links = 0
        elif tag in BLOCK_TAGS or tag == "button":
            self.flush()
            if any(x[0] == tag for x in self.open):
                while True:
                    name, self.frames, self.articles = self.open.pop()
                    if name == tag:
                        break

    def handle_data(self, data: str) -> None:
        if not self.silent:
            self.text.append(data)
            self.linked += len(data) * self.links


def _wrappers(page: _Blocks) -> frozenset[int]:
    """The frames of a page that stand around its main text, not beside it."""
    if not page.n_frames:
        return frozenset()
    sizes = [(len(text) * (1 - linked), frames, articles) for text, linked, frames, articles in page.blocks]
    beside = [x for x in sizes if not x[1] & page.fixed]
    held: Counter[int] = Counter()
    for size, frames, _ in beside:
        for frame in frames:
            held[frame] += size
    total = sum(size for size, *_ in beside)
    found = frozenset(f for f, size in held.items() if size > WRAPPED * total)
    # An article inside a frame counts if it is longer than all that stands free.
    free = sum(size for size, frames, _ in beside if frames <= found)
    inside: Counter[int] = Counter()
    for size, frames, articles in sizes:
        for article in articles:
            around = page.around[article]
            if not around <= found and frames <= found | around and not (free and around & page.fixed):
                inside[article] += size
    best = max(inside, key=inside.__getitem__, default=None)
    return found | page.around[best] if best is not None and inside[best] > free else found


def main_text(html: str | None) -> str:
    """The main text of one page: its kept blocks in page order, joined by one space."""
    parser = _Blocks()
    parser.feed(html or "")
    parser.close()
    parser.flush()
    wrappers = _wrappers(parser)
    free = [(text, linked, bool(articles)) for text, linked, frames, articles in parser.blocks if frames <= wrappers]
    # A page that marks its article has its main text there, whatever it is like.
    marked = any(article for *_, article in free)
    blocks = [(text, linked) for text, linked, article in free if article or not marked]
    seen = []
    for text, linked in blocks:
        low = text.lower()
        words = low.split()
        long = len(words) + (0 if low.isascii() else len(_UNSPACED.findall(low)) / 2) >= LONG_WORDS
        seen.append((linked > MOST_LINKED, long, sum(map(STOP_WORDS.__contains__, words)) / len(words)))
    # Where the stop words are not those of the page's language, length and links decide.
    known = any(long and not links and stops >= LEAST_STOP_WORDS for links, long, stops in seen)
    labels: list[bool | None] = []
    in_row = [n for links, row in itertools.groupby(seen, lambda x: x[0]) for n in [len(list(row))] for _ in range(n)]
    for (text, _), (links, long, stops), n in zip(blocks, seen, in_row):
        if links:
            labels.append(None if marked and n < MENU_LINKS else False)
        elif long and (stops >= LEAST_STOP_WORDS or not marked and (not known or 4 * len(_LATIN.findall(text.lower())) < len(text))):
            labels.append(True)
        else:
            labels.append(False if long and not marked and stops == 0 else None)
    before, after = list(labels), list(labels)
    for k in range(1, len(labels)):
        before[k] = before[k - 1] if labels[k] is None else labels[k]
        after[-k - 1] = after[-k] if labels[-k - 1] is None else labels[-k - 1]
    kept = []
    for (text, _), own, left, right in zip(blocks, labels, before, after):
        near = {left, right} - {None}
        if own or own is None and (marked or True in near or not near):
            kept.append(text)
    return " ".join(kept)


def extracted(pages: DataFrame) -> DataFrame:
    """Per row of ``pages`` (page_id, url, html): page_id, url, text and n_chars.

    A null or empty page has an empty text. Broken markup is read as far as it
    goes. Repeated rows are read each. Other columns are ignored.
    """
    prepare(pages.sparkSession)

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            texts = [main_text(x.as_py()) for x in batch.column(2)]
            yield pa.RecordBatch.from_arrays([batch.column(0), batch.column(1), pa.array(texts, pa.string()), pa.array(map(len, texts), pa.int64())], names=["page_id", "url", "text", "n_chars"])

    kind = dict(pages.dtypes)["page_id"]
    return pages.select("page_id", F.col("url").cast("string"), F.col("html").cast("string")).mapInArrow(run, f"page_id {kind}, url string, text string, n_chars long")
