"""Credentials in whole texts, by strict patterns and by compression novelty.

Strict patterns find assignments to secret names, access key ids and long hexadecimal
strings. Any other long string that follows a sensitive word is a candidate. It is judged
by how many bytes it adds when zstandard compresses it after its surroundings, primed with
a dictionary of identifiers that are common near such words. A name or path that the
surroundings or the dictionary know costs little; a random key costs nearly its length.
Strings that may be keys are left out of the surroundings, so that no key is known from
being used twice or from standing near others.
"""

from __future__ import annotations

import re
from collections.abc import Iterator

import pyarrow as pa
import zstandard
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from clickwise.llm.components import written

KINDS = ("assign", "access", "hex", "novel")
_ASSIGN = re.compile(r"""(?:password|passwd|secret|token|api_?key)["']?\x20*+[:=]\x20*+["']?([A-Za-z0-9+/_.=-]++)""",
                     re.I | re.A)
_ACCESS = re.compile(r"AKIA[A-Z0-9]++")
_HEX = re.compile(r"[0-9a-f]{32,}+")
_SENSITIVE = re.compile(r"(?:passw|secret|token|api.?key|private.?key|credential|auth|bearer)", re.I | re.A)
_STRING = re.compile(r"[A-Za-z0-9+/_=-]{16,}+")
# Words and short numbers between separators. Any other long string may be a key.
_NAME = re.compile(r"[_/=+-]*+(?:(?:[A-Za-z]{1,12}+|[0-9]{1,4}+)(?:[_/=+-]++|\Z))++")
_IDENTIFIER = r"[A-Za-z_][A-Za-z0-9_]{3,}"
AFTER, AROUND, LEAST = 64, 200, 16
# Line ends may be written out, as in JSON.
_BREAK = r"(?:[ \t]*\r?\n[ \t]*|(?:\\r)?\\n)"
_LINE = re.compile(_BREAK + r"""([A-Za-z0-9+/_-]++=*+)(?=[ \t]*(?:[\r\n"']|\\[rn]|\Z))""")
_CLOSING = re.compile(_BREAK + "-----END ")


def certain_spans(text: str) -> list[tuple[str, int, int]]:
    """The strict matches as (kind, start, end) in code points, by start and kind. Matches of a
    kind don't overlap; one that is too short is dropped whole."""
    found = []
    if "=" in text or ":" in text:
        found += [("assign", *m.span()) for m in _ASSIGN.finditer(text) if len(m.group(1)) >= 8]
    found += [("access", *m.span()) for m in _ACCESS.finditer(text) if len(m.group()) >= 16]
    found += [("hex", *m.span()) for m in _HEX.finditer(text)]
    return sorted(found, key=lambda s: (s[1], KINDS.index(s[0])))


def candidates(text: str) -> Iterator[tuple[int, int, int]]:
    """Long strings that begin within 64 characters after a sensitive word, and the lines of the
    same alphabet directly after them, as (start, end, end of the line before or -1)."""
    last = reached = lines_end = -1
    for word in _SENSITIVE.finditer(text):
        at = max(word.end(), lines_end)
        while at <= word.end() + AFTER and (m := _STRING.search(text, at, word.end() + AFTER + LEAST)):
            start = m.start() + (text[max(0, m.start() - 1):m.start() + 1] in ("\\n", "\\r"))
            at = reached if start < reached else _STRING.match(text, m.start()).end()
            # A word inside a string makes the rest of it a candidate too, but not of a very long one.
            if start <= last or start < reached - 4096:
                continue
            last, reached = start, at
            yield start, at, -1
            while (line := _LINE.match(text, at)) and _continues(text, line):
                yield line.start(1), line.end(1), at
                last, at = line.start(1), line.end(1)
                reached = lines_end = at


def _continues(text: str, line: re.Match) -> bool:
    """Whether a line may be more of the key before it, rather than a word or a secret of its own."""
    if certain_spans(line.group(1)) or line.group(1).startswith("-----"):
        return False
    if _CLOSING.match(text, line.end()):
        return True
    return not _NAME.fullmatch(line.group(1)) and (len(line.group(1)) >= LEAST or bool(re.search("[0-9+/=]", line.group(1))))


def without_keys(text: str) -> str:
    """The text with blanks, as many, in place of long strings that may be keys."""
    return _STRING.sub(lambda m: m.group() if _NAME.fullmatch(m.group()) else " " * len(m.group()), text)


def novelty(candidate: str, around: str, dictionary: bytes) -> float:
    """Bytes that the candidate adds to its compressed surroundings, per byte."""
    prime = zstandard.ZstdCompressionDict(dictionary, dict_type=zstandard.DICT_TYPE_RAWCONTENT) if dictionary else None
    compress = zstandard.ZstdCompressor(level=19, dict_data=prime, write_content_size=False).compress
    context = around.encode("utf-8", "replace")
    body = candidate.encode("utf-8", "replace")
    return (len(compress(context + b" " + body)) - len(compress(context + b" "))) / len(body)


_SPAN = pa.struct([("kind", pa.string()), ("start", pa.int32()), ("end", pa.int32())])
_CANDIDATE = pa.struct([("start", pa.int32()), ("end", pa.int32()), ("string", pa.string()), ("around", pa.string()),
                        ("before", pa.int32())])
_SQL_SPAN = "struct<kind: string, start: int, end: int>"


def _scan(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    for whole in batches:
        for begin in range(0, whole.num_rows, 1000):
            batch = whole.slice(begin, 1000)
            certain, possible = [], []
            for text in batch.column(1).to_pylist():
                text = text or ""
                spans = certain_spans(text)
                certain.append([dict(zip(("kind", "start", "end"), s)) for s in spans])
                found = [(s, e, before) for s, e, before in candidates(text) if not any(a < e and s < b for _, a, b in spans)]
                plain = without_keys(text) if found else text
                possible.append([
                    {"start": s, "end": e, "string": text[s:e],
                     "around": plain[max(0, s - AROUND):s] + " " + plain[e:e + AROUND], "before": before}
                    for s, e, before in found])
            yield pa.record_batch([batch.column(0), pa.array(certain, pa.list_(_SPAN)),
                                   pa.array(possible, pa.list_(_CANDIDATE)), batch.column(2)],
                                  names=["id", "certain", "possible", "digest"])


def find_secrets(docs: DataFrame, id_col: str = "doc_id", text_col: str = "text", least_novelty: float = 0.7,
                 dictionary_words: int = 4096) -> DataFrame:
    """(id_col, certain, added) for every row of `docs`: two arrays of spans (kind, start, end)
    in code points, end exclusive, ordered by start and kind (assign, access, hex, novel).

    `added` holds candidates of kind `novel` that mix letters and digits, overlap no certain
    span and add at least `least_novelty` compressed bytes per byte, each with the lines that
    continue it. The identifier dictionary
    keeps the `dictionary_words` identifiers that occur near candidates in most distinct texts. Null and empty texts
    have no spans; repeated rows get the same spans each. Other columns are ignored.
    """
    scanned = written(docs.select(F.col(id_col).cast("long"), F.col(text_col), F.xxhash64(text_col)).mapInArrow(
        _scan, f"id long, certain array<{_SQL_SPAN}>, "
               "possible array<struct<start: int, end: int, string: string, around: string, before: int>>, digest long"),
        "secrets")
    around = scanned.select("digest", F.inline("possible")).select("digest", F.explode(
        F.regexp_extract_all("around", F.lit(_IDENTIFIER), 0)).alias("word")).distinct()  # once per distinct text
    common = (around.groupBy("word").agg(F.count(F.lit(1)).alias("n")).where("n > 1")
              .orderBy(F.desc("n"), "word").limit(dictionary_words).collect())
    dictionary = " ".join(r["word"] for r in reversed(common)).encode()  # the commonest last, where zstandard looks first

    def judge(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            added = []
            for possible in batch.column(2).to_pylist():
                spans: list[dict] = []
                for c in possible:
                    if spans and c["before"] == spans[-1]["end"]:  # more lines of a reported key
                        spans[-1]["end"] = c["end"]
                    elif (len(c["string"]) >= LEAST and re.search("[0-9]", c["string"]) and re.search("[A-Za-z]", c["string"])
                          and novelty(c["string"], c["around"], dictionary) >= least_novelty):
                        spans.append({"kind": "novel", "start": c["start"], "end": c["end"]})
                added.append(spans)
            yield pa.record_batch([batch.column(0), batch.column(1), pa.array(added, pa.list_(_SPAN))],
                                  names=["id", "certain", "added"])

    return scanned.mapInArrow(judge, f"id long, certain array<{_SQL_SPAN}>, added array<{_SQL_SPAN}>").withColumnRenamed(
        "id", id_col)
