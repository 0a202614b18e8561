"""Personal data in texts: spans by rules, and further ones by a character-level tagger.

Rules find e-mail addresses, IP addresses, card and phone numbers in their
usual forms. A bidirectional LSTM with a CRF layer, trained on labelled spans,
adds such data in other forms, as with spaces around the @. It reads
overlapping windows of characters; the tags of each window's middle are joined
over the whole text before spans are read off, so a span is not cut where
windows meet. Every span has a digit or an @, so windows without either have
none and are not tagged.
"""

from __future__ import annotations

import re
from collections.abc import Iterator
from functools import partial

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.types import ArrayType, StructType

from silverline.llm.crf import Tagger

KINDS = ("email", "ip", "card", "phone")
Span = tuple[str, int, int]

#: A window's middle, whose tags count, and what it sees to either side.
MIDDLE, MARGIN = 48, 24
LEAST_LENGTH = 7

_DOMAIN = re.compile(r"[A-Za-z0-9-]+(?:\.[A-Za-z0-9-]+)+")
# A match that began within a run of digits would begin earlier in it too.
_IP = re.compile(r"(?<![0-9])([0-9]++)\.([0-9]++)\.([0-9]++)\.([0-9]++)")
_CARD = re.compile(r"[0-9](?:[ -]?[0-9])++")
_PHONE = re.compile(r"\+[0-9][ ().0-9-]+[0-9]")
_SEED = re.compile(r"[0-9@]")


def _emails(text: str) -> Iterator[tuple[int, int]]:
    at, done = text.find("@"), 0
    while at >= 0:
        begin = at
        while begin > done and _IN_LOCAL[min(ord(text[begin - 1]), 128)]:
            begin -= 1
        domain = _DOMAIN.match(text, at + 1) if begin < at else None
        if domain:
            yield begin, domain.end()
        done = domain.end() if domain else at + 1
        at = text.find("@", done)


_IN_LOCAL = [bool(re.match(r"[A-Za-z0-9._%+-]", chr(c))) and c < 128 for c in range(129)]


def passes_luhn(digits: str) -> bool:
    """The check sum of card numbers."""
    doubled = [int(d) for d in digits[-2::-2]]
    return (sum(int(d) for d in digits[::-2]) + sum(2 * d - 9 * (d > 4) for d in doubled)) % 10 == 0


def rule_spans(text: str) -> list[Span]:
    """Spans in their usual forms, by start and then in the order of KINDS."""
    found = [("email", *span) for span in _emails(text)]
    for match in _IP.finditer(text):
        if all(len(p.lstrip("0")) <= 3 and int(p[-4:]) <= 255 for p in match.groups()):
            found.append(("ip", *match.span()))
    for match in _CARD.finditer(text):
        digits = re.sub(r"[ -]", "", match[0])
        if 14 <= len(digits) <= 19 and passes_luhn(digits):
            found.append(("card", *match.span()))
    for match in _PHONE.finditer(text):
        if 10 <= len(re.sub(r"[^0-9]", "", match[0])) <= 15:
            found.append(("phone", *match.span()))
    return sorted(found, key=lambda s: (s[1], KINDS.index(s[0])))


def _symbols() -> np.ndarray:
    table = np.arange(128)  # ASCII punctuation stands for itself
    table[48:58], table[65:91], table[97:123], table[:33] = 1, 2, 3, 4
    return np.append(table, [5, 0]).astype(np.uint8)  # then: other characters, and none


SYMBOLS = _symbols()


def windows(text: str, wanted: np.ndarray | None = None) -> tuple[np.ndarray, np.ndarray]:
    """Rows of symbols around middles of the text, and the middles' numbers; all that have a digit or @ in view."""
    middles = -(-len(text) // MIDDLE)
    if wanted is None:
        seeds = np.array([m.start() for m in _SEED.finditer(text)], dtype=np.int64)
        wanted = np.unique(np.concatenate([(seeds - MARGIN) // MIDDLE, (seeds + MARGIN) // MIDDLE]))
        wanted = wanted[(wanted >= 0) & (wanted < middles)]
    codes = np.full(middles * MIDDLE + 2 * MARGIN, 129)
    own = np.frombuffer(text.encode("utf-32-le", "surrogatepass"), np.uint32)
    codes[MARGIN : MARGIN + len(text)] = np.minimum(own, 128)
    return SYMBOLS[codes][wanted[:, None] * MIDDLE + np.arange(MIDDLE + 2 * MARGIN)], wanted


def tagged_spans(text: str, middles: np.ndarray, tags: np.ndarray) -> list[Span]:
    """Spans of the tags of the windows' middles, joined over the whole text."""
    if not tags.any():
        return []
    whole = np.zeros(-(-len(text) // MIDDLE) * MIDDLE + 1, np.int8)
    places = middles[:, None] * MIDDLE + np.arange(MIDDLE)
    whole[places] = tags[:, MARGIN : MARGIN + MIDDLE]
    edges = np.flatnonzero(np.diff(whole, prepend=0))
    found = []
    for begin, end in zip(edges, edges[1:]):
        if whole[begin]:
            piece = text[begin:end]
            begin += len(piece) - len(piece.lstrip())
            end = begin + len(piece.strip())
            if end - begin >= LEAST_LENGTH and _SEED.search(piece):
                found.append((KINDS[whole[begin] - 1], int(begin), int(end)))
    return found


def all_spans(texts: list[str | None], tagger: Tagger | None) -> Iterator[tuple[list[Span], list[Span]]]:
    """For each text its spans by rules, and those with the tagger's that overlap none of them."""
    texts = [t or "" for t in texts]
    seen = [windows(t) if tagger and _SEED.search(t) else None for t in texts]
    rows = [w[0] for w in seen if w]
    if rows:
        # Copies of a text share their windows' tags.
        unique, back = np.unique(np.concatenate(rows), axis=0, return_inverse=True)
        parts = [tagger.decode(unique[k : k + 1024]) for k in range(0, len(unique), 1024)]
        tags = np.concatenate(parts).astype(np.int8)
    done = 0
    for text, own in zip(texts, seen):
        base = rule_spans(text) if own or _SEED.search(text) else []
        more = []
        if own:
            mine = tags[back[done : done + len(own[1])]]
            done += len(own[1])
            more = tagged_spans(text, own[1], mine)
            taken = np.zeros(len(text) + 1, bool)
            for _, begin, end in base:
                taken[begin:end] = True
            more = [s for s in more if not taken[s[1] : s[2]].any()]
        yield base, sorted(base + more, key=lambda s: (s[1], KINDS.index(s[0])))


#: Other ways to write a span that rules found; the tagger learns both.
VARIANTS = {
    "email": [("@", " @ "), ("@", " at "), (".", " . ")],
    "ip": [(".", " . ")],
    "card": [],
    "phone": [("+", "00"), ("-", " ")],
}


def fit_tagger(texts: list[str], most: int = 3000, epochs: int = 8) -> Tagger | None:
    """Learn from at most ``most`` windows around labelled spans and other digits; None without spans."""
    rng = np.random.default_rng(0)
    rows, tags, spans = [], [], 0
    for text in dict.fromkeys(texts):
        labelled = rule_spans(text)
        spans += len(labelled)
        for variant in range(2):
            pieces, marks, at = [], [], 0
            for kind, begin, end in labelled:
                if begin < at:
                    continue
                value = text[begin:end]
                options = VARIANTS[kind]
                if variant and options:
                    value = value.replace(*options[rng.integers(len(options))])
                    if not _SEED.search(value):
                        value = text[begin:end]
                pieces += [text[at:begin], value]
                marks += [np.zeros(begin - at, np.int8), np.full(len(value), KINDS.index(kind) + 1, np.int8)]
                at = end
            whole = "".join([*pieces, text[at:]])
            row, middles = windows(whole)
            tag = np.zeros(-(-len(whole) // MIDDLE) * MIDDLE + 2 * MARGIN, np.int8)
            mark = np.concatenate([np.zeros(0, np.int8), *marks])
            tag[MARGIN : MARGIN + len(mark)] = mark
            rows.append(row)
            tags.append(tag[middles[:, None] * MIDDLE + np.arange(MIDDLE + 2 * MARGIN)])
    if not spans:
        return None
    rows, tags = np.concatenate(rows), np.concatenate(tags)
    chosen = rng.permutation(len(rows))[:most]
    tagger = Tagger(len(SYMBOLS), len(KINDS) + 1)
    tagger.fit(rows[chosen], tags[chosen], epochs)
    return tagger


def learn_tagger(documents: DataFrame, most_texts: int = 1500, doc_id: str = "doc_id", text: str = "text") -> Tagger | None:
    """Fit the tagger to at most ``most_texts`` documents that hold a digit or an @, chosen by a hash of the id."""
    some = documents.where(F.col(text).rlike("[0-9@]") & F.col(doc_id).isNotNull())
    ids = some.select(F.col(doc_id).alias("_id")).distinct().orderBy(F.xxhash64("_id"), "_id").limit(most_texts)
    rows = documents.select(F.col(doc_id).alias("_id"), F.col(text).alias("_text")).join(F.broadcast(ids), ["_id"])
    return fit_tagger([r[1] for r in sorted(rows.groupBy("_id").agg(F.min("_text")).collect())])


SPANS = ArrayType(StructType().add("kind", "string").add("begin", "long").add("end", "long"))


def personal_data(
    documents: DataFrame, tagger: Tagger | None, doc_id: str = "doc_id", text: str = "text"
) -> DataFrame:
    """Each row's spans of personal data: those by rules, and all.

    Places are code points, the end exclusive. NULL and empty texts have no
    spans. Repeated rows are searched each; no rows give none.
    """
    return _mapped(documents.select(F.col(doc_id).alias("doc_id"), F.col(text).alias("text")), tagger, "text", None)


def redact(documents: DataFrame, tagger: Tagger | None, text: str = "text") -> DataFrame:
    """The documents with each span of personal data replaced by its kind in brackets, all else as it was."""
    return _mapped(documents, tagger, text, text)


def _redacted(text: str | None, spans: list[Span]) -> str | None:
    at, pieces = 0, []
    for kind, begin, end in spans:
        if begin >= at:
            pieces += [text[at:begin], f"[{kind}]"]
        at = max(at, end)
    return "".join([*pieces, text[at:]]) if spans else text


def _mapped(documents: DataFrame, tagger: Tagger | None, text: str, into: str | None) -> DataFrame:
    """Each row with its spans in two new columns, or with its text redacted in place."""
    shared = documents.sparkSession.sparkContext.broadcast(tagger)
    kept = documents.columns if into else ["doc_id"]
    schema = StructType([documents.schema[c] for c in kept])
    for name in () if into else ("rule_spans", "spans"):
        schema = schema.add(name, SPANS)
    return documents.mapInArrow(partial(_map, shared, documents.columns.index(text), into is not None), schema)


def _map(shared, at: int, redacting: bool, batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    kind = pa.list_(pa.struct([("kind", pa.string()), ("begin", pa.int64()), ("end", pa.int64())]))

    def listed(found: list[list[Span]]) -> pa.Array:
        return pa.array([[{"kind": k, "begin": b, "end": e} for k, b, e in row] for row in found], kind)

    for batch in batches:
        texts = batch.column(at).to_pylist()
        found = list(all_spans(texts, shared.value))
        if redacting:
            changed = pa.array([_redacted(t, every) for t, (_, every) in zip(texts, found)], batch.column(at).type)
            columns = [changed if k == at else c for k, c in enumerate(batch.columns)]
            yield pa.RecordBatch.from_arrays(columns, schema=batch.schema)
        else:
            columns = [batch.column(0), listed([b for b, _ in found]), listed([e for _, e in found])]
            yield pa.RecordBatch.from_arrays(columns, ["doc_id", "rule_spans", "spans"])
