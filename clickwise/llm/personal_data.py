"""Personal data in whole texts: e-mail addresses, IP addresses, card and phone numbers.

Strict patterns find the certain spans. Loose generators propose many more, which may
overlap: numbers in any grouping, addresses with a spelt-out at sign. Boosted trees judge
these by their format and by the words before them.

The trees must not learn the strict format, as it is what the proposals lack. So each strict
span is rewritten in a loose form in its own surroundings, and that is a positive example of
its kind and a negative one of the others. Other numbers of the corpus are negative examples
where no word before them announces the kind; those after such words might be personal data
and are left out. A quarter of the negative examples is treated as if such a word came before,
so that the word alone doesn't decide. A proposal is added where its probability reaches the
threshold at which held-out examples are right in nine of ten cases.
"""

from __future__ import annotations

import random
import re
from bisect import bisect_right
from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from clickwise.llm.boosting import BoostedTrees
from clickwise.llm.components import written

KINDS = ("email", "ip", "card", "phone")
_LOCAL = re.compile(r"[A-Za-z0-9._%+-]")
_DOMAIN = re.compile(r"[A-Za-z0-9-]++(?:\.[A-Za-z0-9-]++)++")
# A number's first digit starts the leftmost match; possessive runs keep long numbers linear.
_IP = re.compile(r"(?<![0-9])([0-9]++)\.([0-9]++)\.([0-9]++)\.([0-9]++)")
_CARD = re.compile(r"[0-9](?:[ -]?[0-9])+")
_PHONE = re.compile(r"\+[0-9][ ().0-9-]+[0-9]")
_NUMBER = re.compile(r"[+(]?[0-9](?:[ ().+/-]{0,3}[0-9]){5,}")
_SPELT = re.compile(r"(?<![A-Za-z0-9._-])[A-Za-z0-9._-]{1,64} ?(?:\(at\)|\[at\]|@) ?"
                    r"[A-Za-z0-9-]{1,64}(?: ?(?:\.|\(dot\)|\[dot\]) ?[A-Za-z0-9-]{1,64}){1,8}")
_DIGITS = re.compile(r"[0-9]+")
# Words that announce a kind of personal data.
CONTEXT = {
    "email": re.compile(r"mail|contact|write", re.I), "ip": re.compile(r"\bip\b|address|host|server", re.I),
    "card": re.compile(r"card|visa|credit|payment|account", re.I),
    "phone": re.compile(r"phone|tel\b|call|mobile|fax|whatsapp", re.I),
}
FEATURES = 16
ANNOUNCED = 14  # the feature that tells whether a word of CONTEXT comes before
BEFORE = 40  # characters in which it is looked for


def luhn(digits: str) -> bool:
    total = 0
    for i, d in enumerate(reversed(digits)):
        n = int(d) * (1 + i % 2)
        total += n - 9 * (n > 9)
    return total % 10 == 0


def certain_spans(text: str) -> list[tuple[str, int, int]]:
    """The strict matches as (kind, start, end) in code points, by kind and start. Matches of a
    kind don't overlap; one that fails its check is dropped whole."""
    found = []
    last, at = 0, text.find("@")
    while at >= 0:
        domain, start = _DOMAIN.match(text, at + 1), at
        while start > last and _LOCAL.match(text, start - 1):
            start -= 1
        if domain and start < at:
            found.append(("email", start, last := domain.end()))
        at = text.find("@", max(at + 1, last))
    for m in _IP.finditer(text):
        if all(len(p := part.lstrip("0")) <= 3 and int(p or 0) <= 255 for part in m.groups()):
            found.append(("ip", *m.span()))
    for m in _CARD.finditer(text):
        if m.end() - m.start() >= 13 and 13 <= len(d := re.sub("[ -]", "", m.group())) <= 19 and luhn(d):
            found.append(("card", *m.span()))
    for m in _PHONE.finditer(text):
        if 9 <= sum(map(len, _DIGITS.findall(m.group()))) <= 15:
            found.append(("phone", *m.span()))
    return found


def proposals(text: str) -> Iterator[tuple[str, int, int, list[float]]]:
    """Possible spans with features of their format and context."""
    has_at = any(sign in text for sign in ("@", "(at)", "[at]"))
    for pattern, kinds in ((_NUMBER, KINDS[1:]), (_SPELT, KINDS[:1]))[:1 + has_at]:
        for m in pattern.finditer(text):
            span, before = m.group(), text[max(0, m.start() - BEFORE):m.start()]
            groups = [len(g) for g in _DIGITS.findall(span)[:64]]
            digits = sum(map(len, _DIGITS.findall(span)))
            after = text[m.end():m.end() + 1]
            common = [len(span), digits, len(groups), max(groups, default=0), groups[-1] if groups else 0,
                      span.count("."), span.count("-"), span.count("("), span.count(" "), span[0] == "+",
                      9 <= digits <= 19 and luhn("".join(_DIGITS.findall(span))),
                      before[-1:].isalnum() or before[-1:] in tuple("=/_"), after.isalnum() or after == "_"]
            for kind in kinds:
                yield (kind, *m.span(), [*map(float, common), float(KINDS.index(kind)),
                                         float(bool(CONTEXT[kind].search(before))), float("@" in span)])


def loosened(kind: str, span: str) -> str:
    """A strict span as people write it to be read by people; the same one for equal spans."""
    chance = random.Random(span)
    if kind == "email":
        name, host = span.split("@")
        return name + chance.choice((" (at) ", "(at)", " [at] ", " @ ")) + host.replace(".", chance.choice((".", " (dot) ", "[dot]")))
    digits = "".join(_DIGITS.findall(span))
    if kind == "ip":
        return chance.choice((" . ", ". ", "-")).join(_DIGITS.findall(span))
    if kind == "card":
        return chance.choice((".", "/", " - ", "  ")).join(digits[i:i + 4] for i in range(0, len(digits), 4))
    area, office, line = digits[-10:-7], digits[-7:-4], digits[-4:]
    return chance.choice(("({}) {}-{}", "({}) {} {}", "{}-{}-{}", "{}.{}.{}", "{} {} {}", "{}/{}-{}")).format(area, office, line)


def loose_examples(text: str, spans: list[tuple[str, int, int]]) -> Iterator[tuple[bool, list[float]]]:
    """Features of strict spans in a loose form, and whether each is of the kind it is proposed as."""
    for kind, start, end in spans:
        before, loose = text[max(0, start - BEFORE):start], loosened(kind, text[start:end])
        for proposed, a, b, x in proposals(before + loose + text[end:end + 1]):
            if a < len(before) + len(loose) and b > len(before):
                yield proposed == kind, x


_SPAN = pa.struct([("kind", pa.string()), ("start", pa.int32()), ("end", pa.int32())])
_PROPOSED = pa.struct([("kind", pa.string()), ("start", pa.int32()), ("end", pa.int32()), ("certain", pa.bool_()),
                       ("x", pa.list_(pa.float32()))])
_EXAMPLE = pa.struct([("right", pa.bool_()), ("x", pa.list_(pa.float32()))])
_SQL_SPAN = "struct<kind: string, start: int, end: int>"


def _scan(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    for whole in batches:
        for begin in range(0, whole.num_rows, 1000):
            batch = whole.slice(begin, 1000)
            certain, proposed, examples = [], [], []
            for text in batch.column(1).to_pylist():
                spans = certain_spans(text or "")
                starts = {k: [(s, e) for kind, s, e in spans if kind == k] for k in KINDS}
                rows = []
                for kind, start, end, x in proposals(text or ""):
                    # Of each kind, the last span that begins before `end`.
                    last = [own[i - 1] for own in starts.values() if (i := bisect_right(own, (end, -1)))]
                    rows.append({"kind": kind, "start": start, "end": end, "x": x, "certain": any(e > start for _, e in last)})
                certain.append([dict(zip(("kind", "start", "end"), s)) for s in spans])
                proposed.append(rows)
                examples.append([{"right": right, "x": x} for right, x in loose_examples(text or "", spans)])
            yield pa.record_batch([batch.column(0), pa.array(certain, pa.list_(_SPAN)), pa.array(proposed, pa.list_(_PROPOSED)),
                                   pa.array(examples, pa.list_(_EXAMPLE))], names=["id", "certain", "proposed", "examples"])


def fit_proposals(x: np.ndarray, y: np.ndarray, held: np.ndarray, precision: float) -> tuple[BoostedTrees, float] | None:
    """Trees fitted on the rows not `held` out, and the least probability from which on the
    others are positive with the wanted precision; None if that can't be learned."""
    if len(y) < 30 or not 0 < y[~held].mean() < 1:
        return None
    trees = BoostedTrees().fit(x[~held], y[~held])
    chance = trees.probability(x[held])
    order = np.argsort(-chance)
    right = np.cumsum(y[held][order]) / np.arange(1, held.sum() + 1)
    good = np.flatnonzero(right >= precision)
    return (trees, max(0.5, float(chance[order][good[-1]]))) if len(good) else None


def find_personal_data(docs: DataFrame, id_col: str = "doc_id", text_col: str = "text", precision: float = 0.9,
                       max_examples: int = 20_000) -> DataFrame:
    """(id_col, certain, added) for every row of `docs`: two arrays of spans (kind, start, end)
    in code points, end exclusive, ordered by kind (email, ip, card, phone) and start.

    `added` holds the proposals that the trees select and that no certain span overlaps. The
    trees learn from at most about `max_examples` examples, chosen by a hash of the document; a
    corpus without certain spans has nothing to learn from and gets none added. Null and empty texts have no spans; repeated rows get the same spans each.
    Other columns are ignored.
    """
    scanned = written(docs.select(F.col(id_col).cast("long"), F.col(text_col)).mapInArrow(
        _scan, f"id long, certain array<{_SQL_SPAN}>, proposed array<struct<kind: string, start: int, end: int, "
               "certain: boolean, x: array<float>>>, examples array<struct<right: boolean, x: array<float>>>"), "personal-data")
    others = f"transform(filter(proposed, p -> NOT p.certain AND p.x[{ANNOUNCED}] = 0), p -> struct(false AS right, p.x AS x))"
    examples = scanned.select("id", F.expr(f"concat(examples, {others})").alias("examples"))
    total = examples.agg(F.sum(F.size("examples"))).first()[0] or 0
    share = int(1_000_000 * min(1.0, max_examples / max(1, total)))
    # Equal examples are either all held out or all learned from.
    rows = examples.where(F.pmod(F.xxhash64("id"), F.lit(1_000_000)) < share).select(F.inline("examples")).select(
        "right", "x", F.pmod(F.xxhash64("x"), F.lit(12)).alias("group")).limit(2 * max_examples).toArrow()
    x = rows["x"].combine_chunks().flatten().to_numpy().reshape(-1, FEATURES).copy()
    right, group = rows["right"].to_numpy(), rows["group"].to_numpy()
    x[~right & (group % 4 == 0), ANNOUNCED] = 1
    fitted = fit_proposals(x, right.astype(float), group % 3 == 0, precision)
    empty = F.array().cast(f"array<{_SQL_SPAN}>")
    if fitted is None:
        return scanned.select(F.col("id").alias(id_col), "certain", empty.alias("added"))
    trees, least = fitted

    def select(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            added = []
            for proposed in batch.column(2).to_pylist():
                open_rows = [p for p in proposed if not p["certain"]]
                if not open_rows:
                    added.append([])
                    continue
                chance = trees.probability(np.array([p["x"] for p in open_rows]).reshape(-1, FEATURES))
                best: dict[tuple[int, int], tuple] = {}
                for p, c in zip(open_rows, chance):  # one kind per place
                    key = (p["start"], p["end"])
                    if c >= least and c > best.get(key, (0.0,))[0]:
                        best[key] = (c, p["kind"])
                spans = sorted((KINDS.index(kind), s, e) for (s, e), (_, kind) in best.items())
                added.append([{"kind": KINDS[k], "start": s, "end": e} for k, s, e in spans])
            yield pa.record_batch([batch.column(0), batch.column(1), pa.array(added, pa.list_(_SPAN))],
                                  names=["id", "certain", "added"])

    return scanned.mapInArrow(select, f"id long, certain array<{_SQL_SPAN}>, added array<{_SQL_SPAN}>").withColumnRenamed(
        "id", id_col)
