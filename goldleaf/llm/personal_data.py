"""Find and mask e-mail addresses, IP addresses, payment cards and phone numbers in texts.

Fixed patterns find what is well formed.  A character tagger, trained from the patterns' own
spans in the corpus, adds what they miss: numbers with a slip in a digit, odd separators, missing prefixes.
"""

from __future__ import annotations

import hashlib
import re
from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, functions as F

from goldleaf.llm.char_tagger import CharTagger, encoded, train

KINDS = ("email", "ip", "card", "phone")
WINDOW = 64
#: Windows of the corpus that the tagger learns from, at most; the rest of the corpus is only read.
TRAINING_WINDOWS = 3000

_MAIL_NAME = "ABCDEFGHIJKLMNOPQRSTUVWXYZabcdefghijklmnopqrstuvwxyz0123456789._%+-"
_MAIL_HOST = re.compile(r"@[A-Za-z0-9-]+(?:\.[A-Za-z0-9-]+)+")
# A run of digits that does not start an address can't start one further on, so later starts are skipped.
_IP = re.compile(r"(?<![0-9])[0-9]++\.[0-9]++\.[0-9]++\.[0-9]++")
_CARD = re.compile(r"[0-9](?:[ -]?[0-9])++")
_PHONE = re.compile(r"\+[0-9][ ().0-9-]+[0-9]")
_CUE = re.compile(r"[0-9@]")
#: What a span added by the tagger must hold at least: digits, and these characters.
_PLAUSIBLE = {"email": (0, "@."), "ip": (4, "."), "card": (13, ""), "phone": (7, "")}

Span = tuple[str, int, int]


def _digits(text: str) -> str:
    return re.sub("[^0-9]", "", text)


def _luhn(digits: str) -> bool:
    doubled = sum(sum(divmod(2 * int(d), 10)) for d in digits[-2::-2])
    return (doubled + sum(int(d) for d in digits[::-2])) % 10 == 0


def _emails(text: str) -> Iterator[tuple[int, int]]:
    done, at = 0, text.find("@")
    while at >= 0:
        first = done + len(text[done:at].rstrip(_MAIL_NAME)) if at > done else at
        host = _MAIL_HOST.match(text, at) if first < at else None
        if host:
            yield first, host.end()
        done = host.end() if host else at + 1
        at = text.find("@", done)


def pattern_spans(text: str) -> tuple[list[Span], list[Span]]:
    """The spans of each kind that pass their rules, and those with the right form that fail them.

    Ranges count characters and exclude the end.  Spans of one kind don't overlap; the leftmost
    is taken and nothing is tried again within one that fails.
    """
    good: list[Span] = [("email", *span) for span in _emails(text)]
    bad: list[Span] = []
    for m in _IP.finditer(text):
        fits = all(len(p.lstrip("0")) < 4 and int(p) <= 255 for p in m.group().split("."))
        (good if fits else bad).append(("ip", *m.span()))
    for m in _CARD.finditer(text):
        digits = _digits(m.group()) if len(m.group()) >= 16 else ""
        if digits:
            (good if 16 <= len(digits) <= 19 and _luhn(digits) else bad).append(("card", *m.span()))
    for m in _PHONE.finditer(text):
        (good if 8 <= len(_digits(m.group())) <= 15 else bad).append(("phone", *m.span()))
    return good, bad


def _stretches(text: str) -> list[tuple[int, int]]:
    """Parts of a text with a digit or an @ nearby.  Nothing of the four kinds can lie elsewhere."""
    out: list[tuple[int, int]] = []
    for m in _CUE.finditer(text):
        a, b = max(0, m.start() - WINDOW // 2), min(len(text), m.end() + WINDOW // 2)
        if out and a <= out[-1][1]:
            out[-1] = (out[-1][0], b)
        else:
            out.append((a, b))
    return out


def _tagged(text: str, first: int, spans: list[Span]) -> tuple[np.ndarray, np.ndarray]:
    """A window's characters and tags: 0 outside, then two for each kind, at its first and its other characters."""
    chars, tags = np.zeros(WINDOW, np.int16), np.zeros(WINDOW, np.int64)
    part = encoded(text[first:first + WINDOW])
    chars[:len(part)] = part
    for kind, a, b in spans:
        tag = 1 + 2 * KINDS.index(kind)
        tags[max(0, a - first):max(0, b - first)] = tag + 1
        if 0 <= a - first < WINDOW:
            tags[a - first] = tag
    return chars, tags


def _examples(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    """One labelled window for each stretch without a doubtful span, and one from the text's start."""
    for batch in batches:
        rows = []
        for text in batch.column("text").to_pylist():
            text = text or ""
            good, bad = pattern_spans(text)
            for a, b in [(0, 1), *_stretches(text)]:
                first = a + (len(text) * 7 + a) % max(1, min(WINDOW // 2, b - a))
                near = [s for s in good if s[1] < first + WINDOW and s[2] > first]
                if text and not any(s[1] < first + WINDOW and s[2] > first for s in bad):
                    chars, tags = _tagged(text, first, near)
                    rows.append((text[first:first + WINDOW], chars.tobytes(), tags.astype(np.int8).tobytes(), bool(near)))
        yield pa.RecordBatch.from_pylist(
            [dict(zip(("part", "chars", "tags", "holds"), r)) for r in rows],
            schema=pa.schema([("part", pa.string()), ("chars", pa.binary()), ("tags", pa.binary()), ("holds", pa.bool_())]))


def _invented(kind: str, random: np.random.Generator) -> str:
    """A made-up span of the kind, so that the tagger knows kinds which the corpus hardly has."""
    digits = lambda n: "".join(map(str, random.integers(0, 10, n)))
    letters = lambda n: "".join(random.choice(list("abcdefghijklmnoprstuvw"), n))
    if kind == "email":
        return f"{letters(random.integers(2, 9))}{random.choice(['.', '_', ''])}{digits(2)}@{letters(5)}{random.choice(['', '7'])}.{letters(3)}"
    if kind == "ip":
        return ".".join(str(random.integers(0, 256)) for _ in range(4))
    if kind == "card":
        return random.choice(["", "", " ", "-"]).join(digits(4) for _ in range(4))
    return f"+{random.integers(1, 99)} {random.choice(['(%s) ', '%s ', '%s-']) % digits(3)}{digits(3)}-{digits(4)}"


def train_tagger(docs: DataFrame) -> CharTagger | None:
    """Fit the tagger to labelled windows of ``docs``; None if there is no text.

    At most ``TRAINING_WINDOWS`` windows are used, chosen by the hash of their text, half of them
    with spans where there are enough.  Into half of the others a made-up span is put.
    """
    windows = docs.select("text").mapInArrow(_examples, "part string, chars binary, tags binary, holds boolean")
    share = (windows.select("chars", "tags", "holds", F.pmod(F.xxhash64("part"), F.lit(1 << 40)).alias("order")).distinct()
             .orderBy(F.when(F.col("holds"), F.col("order") / 4).otherwise(F.col("order")), "order", "chars")
             .limit(TRAINING_WINDOWS).collect())
    if not share:
        return None
    random = np.random.default_rng(1)
    chars = np.stack([np.frombuffer(r.chars, np.int16) for r in share]).copy()
    tags = np.stack([np.frombuffer(r.tags, np.int8) for r in share]).astype(np.int64)
    for row in np.flatnonzero(~np.array([r.holds for r in share]))[::2]:
        kind = str(random.choice(KINDS))
        made = f" {_invented(kind, random)} "
        at = int(random.integers(0, WINDOW - len(made)))
        chars[row, at:at + len(made)] = encoded(made)
        tags[row] = _tagged(" " * WINDOW, 0, [(kind, at + 1, at + len(made) - 1)])[1]
    return train(chars, tags, 1 + 2 * len(KINDS))


def _added(text: str, first: int, tags: np.ndarray, known: list[Span]) -> Iterator[Span]:
    """The tagger's spans in a stretch that no pattern's span touches and that hold what their kind needs."""
    kinds = (tags + 1) // 2
    begins = np.flatnonzero((kinds > 0) & (np.diff(kinds, prepend=0) != 0))
    for a in begins:
        b = a + int(np.argmax(np.append(kinds[a:], 0) != kinds[a]))
        raw = text[first + a:first + b]
        start = first + a + len(raw) - len(raw.lstrip())
        part, kind = raw.strip(), KINDS[kinds[a] - 1]
        digits, needed = _PLAUSIBLE[kind]
        if part and len(_digits(part)) >= digits and all(c in part for c in needed):
            end = start + len(part)
            if not any(s < end and e > start for _, s, e in known):
                yield kind, start, end


def found_spans(texts: list[str], tagger: CharTagger | None) -> list[tuple[list[Span], list[Span]]]:
    """For each text the patterns' spans and all spans, each by kind and start."""
    order = lambda spans: sorted(spans, key=lambda s: (KINDS.index(s[0]), s[1], s[2]))
    base = [order(pattern_spans(t)[0]) for t in texts]
    everything = [list(spans) for spans in base]
    if tagger:
        places = [(k, a, b) for k, t in enumerate(texts) for a, b in _stretches(t)]
        paths = tagger.tags([encoded(texts[k][a:b]) for k, a, b in places], WINDOW)
        for (k, a, _), path in zip(places, paths):
            everything[k] += _added(texts[k], a, path, base[k])
    return [(b, order(e)) for b, e in zip(base, everything)]


def _written(spans: list[Span]) -> str:
    return ",".join(f"{kind}:{a}:{b}" for kind, a, b in spans)


def _batched(column: pa.Array, size: int = 1000) -> Iterator[list[str]]:
    for first in range(0, len(column), size):
        yield [t or "" for t in column.slice(first, size).to_pylist()]


def personal_data(docs: DataFrame) -> DataFrame:
    """List the personal data in every text of ``docs`` (``doc_id``, ``text``).

    Returns for each row ``doc_id``, the number of pattern spans by kind (``n_email``, ``n_ip``, ``n_card``,
    ``n_phone``), ``base_sha256`` (digest of those spans as ``kind:start:end``, by kind, then start, joined by commas) and
    ``spans`` (all spans, the tagger's too, written likewise).  Null texts count as empty and
    have no spans; repeated rows and extra columns don't matter.
    """
    tagger = train_tagger(docs)

    def find(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            found = [f for texts in _batched(batch.column("text")) for f in found_spans(texts, tagger)]
            counts = [pa.array([sum(s[0] == kind for s in base) for base, _ in found], pa.int64()) for kind in KINDS]
            yield pa.RecordBatch.from_arrays(
                [batch.column("doc_id"), *counts,
                 pa.array([hashlib.sha256(_written(base).encode()).hexdigest() for base, _ in found], pa.string()),
                 pa.array([_written(all_) for _, all_ in found], pa.string())],
                names=["doc_id", *(f"n_{kind}" for kind in KINDS), "base_sha256", "spans"])

    return docs.select(F.col("doc_id").cast("long"), "text").mapInArrow(
        find, "doc_id long, n_email long, n_ip long, n_card long, n_phone long, base_sha256 string, spans string")


def masked(text: str, spans: list[Span]) -> str:
    """Put ``<KIND>`` in the place of every span; of overlapping spans the first names them all."""
    out, done = [], 0
    for kind, a, b in sorted(spans, key=lambda s: (s[1], -s[2])):
        if a >= done:
            out += [text[done:a], f"<{kind.upper()}>"]
        done = max(done, b)
    return "".join(out) + text[done:]


def mask_personal_data(docs: DataFrame) -> DataFrame:
    """``docs`` with all personal data in ``text`` masked; nulls and all other columns stay as they are."""
    tagger = train_tagger(docs)

    def mask(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            column = batch.column("text")
            texts = [masked(t, all_) for part in _batched(column)
                     for t, (_, all_) in zip(part, found_spans(part, tagger))]
            nulls = column.is_null().to_numpy(zero_copy_only=False)
            changed = pa.array(texts, type=column.type, mask=nulls)
            yield batch.set_column(batch.schema.get_field_index("text"), "text", changed)

    return docs.mapInArrow(mask, docs.schema)
