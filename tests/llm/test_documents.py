"""Deduplication, packing, mixing and grading of documents, against plain Python versions."""

from __future__ import annotations

import hashlib
import os
import random
import re
import zlib
from collections import Counter, defaultdict

import numpy as np
import pytest
from pyspark.sql import functions as F

from clickwise.llm import near_duplicates, repeated_passages, tokens
from clickwise.llm.components import connected_components, written
from clickwise.llm.exact_duplicates import digest_index, exact_duplicates
from clickwise.llm.mixing import mixing_rates
from clickwise.llm.near_duplicates import near_duplicate_components
from clickwise.llm.packing import pack_documents, plan_packing
from clickwise.llm.quality import grade_documents, train_grade_model
from clickwise.llm.queries import tokenizer_path
from clickwise.llm.repeated_passages import remove_repeated_passages
from clickwise.llm.tokens import WordTokenizer
from clickwise.workspace import fresh_path

# Columns besides the two that count, named like the operators' own.
SCHEMA = "doc_id long, text string, id string, digest int, n string, key int, component int, tokens string"


def table(spark, texts: dict[int, str | None], repeat: tuple[int, ...] = ()):
    rows = [(i, t, None, 1, "x", None, 3, "y") for i, t in texts.items()]
    return spark.createDataFrame(rows + [r for r in rows if r[0] in repeat], SCHEMA)


@pytest.fixture(scope="module")
def texts() -> dict[int, str | None]:
    """Made-up prose with near copies, shared passages, blanks, nulls and one very long text."""
    rng = random.Random(3)
    words = ["".join(rng.choice("abcdeéñ") for _ in range(rng.randint(1, 7))) for _ in range(400)]
    base = [[rng.choice(words) for _ in range(rng.randint(40, 120))] for _ in range(12)]
    found: dict[int, str | None] = {0: None, 1: "", 2: " \t\n", 3: "one", 4: "ONE", 5: "o n e", 6: "one two", 7: None}
    for i in range(10, 130):
        own = list(rng.choice(base))
        for _ in range(rng.randint(0, 12)):
            own[rng.randrange(len(own))] = rng.choice(words)
        found[i] = " ".join(own) + "\n" * rng.randint(0, 2)
    found[200] = " ".join(rng.choice(words) for _ in range(150_000))
    found[201] = found[11].upper() + found[12]
    return found


def roots(vertices, links) -> dict[int, int]:
    parent = {v: v for v in vertices}

    def find(v):
        while parent[v] != v:
            v = parent[v]
        return v

    for a, b in links:
        a, b = find(a), find(b)
        parent[max(a, b)] = min(a, b)
    return {v: find(v) for v in vertices}


def test_components_of_chains_stars_and_repeated_links(spark):
    rng = random.Random(1)
    links = [(i, i + 1) for i in range(100, 160)] + [(7, i) for i in range(8, 40)] + [(300, 300), (9, 8), (9, 8)]
    links += [(rng.randint(400, 600), rng.randint(400, 600)) for _ in range(120)]
    rng.shuffle(links)
    got = {r.vertex: r.component for r in connected_components(spark.createDataFrame(links, "a long, b long")).collect()}
    real = [(a, b) for a, b in links if a != b]
    want = roots({v for link in real for v in link}, real)
    assert got == want
    assert connected_components(spark.createDataFrame([], "a long, b long")).count() == 0


def test_exact_duplicates_keep_the_longest_then_first(spark, texts):
    path = fresh_path(spark, "digest-index")
    index = digest_index(spark, path, 4)
    got = exact_duplicates(table(spark, texts), index).collect()
    groups = defaultdict(list)
    digest = {i: hashlib.sha256(re.sub("[\x20\x09-\x0d]", "", t or "").encode()).hexdigest() for i, t in texts.items()}
    for i, t in texts.items():
        groups[digest[i]].append((-len(t or ""), i))
    assert {tuple(r) for r in got} == {
        (i, min(groups[d])[1], len(groups[d]), min(groups[d])[1] == i, d) for i, d in digest.items()}

    # A later batch meets the index, also when that is opened again.
    index.close()
    index = digest_index(spark, path, 4)
    later = exact_duplicates(table(spark, {900: "on e", 901: "new"}), index).collect()
    assert {(r.doc_id, r.keep_id, r.kept) for r in later} == {(900, 5, False), (901, 901, True)}
    assert sum(run.count() for run in index.tables()) == len(groups) + 1
    assert exact_duplicates(table(spark, {}), index).count() == 0


@pytest.mark.parametrize("size", [2, 5])
def test_near_duplicates_equal_a_comparison_of_all_pairs(spark, texts, size):
    lower = str.maketrans({chr(c): chr(c + 32) for c in range(65, 91)})
    sets = {}
    for i, t in texts.items():
        words = re.findall(r"[^\x20\x09-\x0D]+", (t or "").translate(lower))
        sets[i] = {tuple(words[k:k + size]) for k in range(max(1, len(words) - size + 1))} if words else set()
    links = [(i, j) for i in sets for j in sets if i < j and sets[i]
             and 100 * len(sets[i] & sets[j]) >= 80 * len(sets[i] | sets[j])]
    want = roots(sets, links)
    got = near_duplicate_components(table(spark, texts, repeat=(0, 11)), shingle_words=size).collect()
    assert len(got) == len(texts) + 2
    assert {tuple(r) for r in got} == {(i, len(sets[i]), want[i], want[i] == i) for i in sets}
    assert near_duplicate_components(table(spark, {})).count() == 0


def test_texts_from_one_template_are_not_all_compared(spark, monkeypatch):
    """Made-up notices share three quarters of their words; every tenth has a near copy."""
    rng = random.Random(6)
    compared = []
    confirmed = near_duplicates._confirmed

    def counting(groups, sets, percent):
        pairs = groups.groupBy("key").agg((F.count_if("query") * F.count_if("member")).alias("n"))
        compared.append(pairs.agg(F.sum("n")).first()[0] or 0)
        return confirmed(groups, sets, percent)

    monkeypatch.setattr(near_duplicates, "_confirmed", counting)
    template = [f"common{k}" for k in range(150)]
    work = {}
    for count in (1000, 2000):
        texts = {}
        for i in range(count):
            texts[i] = " ".join(template + [f"own{rng.randrange(10 ** 9)}" for _ in range(50)])
            if i % 10 == 0:
                texts[count + i] = texts[i] + f" copy{i}"
        compared.clear()
        got = near_duplicate_components(table(spark, texts), shingle_words=2).collect()
        assert {r.doc_id: r.component_id for r in got} == {i: i % count for i in texts}
        work[count] = sum(compared)
    assert work[2000] < 2.6 * work[1000]


def test_packing_plan_places_every_piece_once():
    rng = random.Random(2)
    for _ in range(200):
        capacity = rng.choice([8, 40, 100])
        counts = {rng.randint(1, capacity): rng.randint(1, 9) for _ in range(rng.randint(0, 15))}
        sequences, ranks = defaultdict(list), defaultdict(list)
        for length, first, last, sequence, offset in plan_packing(counts, capacity, rng.choice([1, 3, 200])):
            ranks[length] += range(first, last + 1)
            for k in range(last - first + 1):
                sequences[sequence + k].append((offset, length))
        assert {n: sorted(r) for n, r in ranks.items()} == {n: list(range(c)) for n, c in counts.items()}
        for pieces in sequences.values():
            end = 0
            for offset, length in sorted(pieces):
                assert offset == end
                end += length
            assert end <= capacity


def test_packed_pieces_give_back_the_token_ids(spark, texts):
    from tokenizers import Tokenizer
    library = Tokenizer.from_file(tokenizer_path())
    rows = pack_documents(table(spark, texts), tokenizer_path(), with_ids=True).collect()
    pieces, sequences = defaultdict(dict), defaultdict(list)
    for r in rows:
        assert zlib.crc32(r.ids) == r.ids_crc32 and len(r.ids) == 4 * r.length <= 4 * 2048
        pieces[r.doc_id][r.start] = bytes(r.ids)
        sequences[r.sequence_id].append((r.offset, r.length))
    for i, t in texts.items():
        want = np.array(library.encode(t or "", add_special_tokens=False).ids + [0], "<u4").tobytes()
        assert b"".join(pieces[i][k] for k in sorted(pieces[i])) == want
    for placed in sequences.values():
        assert [o for o, _ in sorted(placed)] == [sum(n for o2, n in placed if o2 < o) for o, _ in sorted(placed)]
    assert len(sequences) <= 1.02 * sum(r.length for r in rows) / 2048 + 1
    assert pack_documents(table(spark, {}), tokenizer_path()).count() == 0


def test_cached_words_tokenise_like_whole_texts():
    from tokenizers import Tokenizer
    library, words = Tokenizer.from_file(tokenizer_path()), WordTokenizer.load(tokenizer_path())
    rng = random.Random(4)
    parts = [*"abAB'sté́İßΣ  \x1c\x85\t\r\n 0½日한🙂.-_", "<|endoftext|>", "'ll"]
    odd = ["".join(rng.choice(parts) for _ in range(rng.randrange(40))) for _ in range(2000)]
    assert words.encode(odd) == [np.array(library.encode(t, add_special_tokens=False).ids, "<u4").tobytes() for t in odd]


@pytest.mark.parametrize("per_key", [16_384, 5])
def test_repeated_passages_equal_a_count_of_all_runs(spark, texts, per_key):
    data = {i: (t or "").encode() for i, t in texts.items()}
    runs = Counter(b[k:k + 200] for b in data.values() for k in range(len(b) - 199))
    want = {}
    for i, b in data.items():
        steps = np.zeros(len(b) + 1, int)
        for k in range(len(b) - 199):
            if runs[b[k:k + 200]] > 1:
                steps[k] += 1
                steps[k + 200] -= 1
        gone = np.cumsum(steps[:-1]) > 0
        kept = np.frombuffer(b, np.uint8)[~gone].tobytes()
        want[i] = (len(b), int(gone.sum()), int((np.diff(gone.astype(int), prepend=0) == 1).sum()),
                   hashlib.sha256(kept).hexdigest())
    got = remove_repeated_passages(table(spark, texts), strings_per_key=per_key).collect()
    assert {r[0]: tuple(r[1:]) for r in got} == want
    assert remove_repeated_passages(table(spark, {})).count() == 0


def test_repeated_rows_and_null_ids_keep_their_rows(spark):
    rng = random.Random(2)
    long = ["".join(rng.choice("abcdef ") for _ in range(300)) for _ in range(3)]
    rows = [(1, long[0]), (2, long[1]), (2, long[1]), (None, long[2]), (None, long[0][:250] + "x"), (None, None)]
    docs = spark.createDataFrame(rows, "doc_id long, text string")
    got = remove_repeated_passages(docs).collect()
    assert sorted((r.doc_id or 0, r.n_bytes, r.n_removed) for r in got) == [
        (0, 0, 0), (0, 251, 250), (0, 300, 0), (1, 300, 250), (2, 300, 300), (2, 300, 300)]


def test_a_common_passage_does_not_multiply_rows(spark, monkeypatch):
    """Texts of their own around one passage: no later step holds more rows than the first. Were
    every text's strings divided to the end, there would be 34 times as many."""
    rng = random.Random(7)
    passage = "".join(rng.choice("abcdefgh ") for _ in range(500))
    own = ["".join(rng.choice("abcdefgh ") for _ in range(300)) for _ in range(1200)]
    sizes = []

    def counted(df, purpose):
        out = written(df, purpose)
        if purpose == "anchored-strings":
            sizes.append(out.count())
        return out

    monkeypatch.setattr(repeated_passages, "written", counted)
    got = remove_repeated_passages(table(spark, {i: t[:150] + passage + t[150:] for i, t in enumerate(own)}),
                                   strings_per_key=100).collect()
    assert len(got) == 1200 and all(500 <= r.n_removed < 510 for r in got)
    assert len(sizes) > 1 and max(sizes[1:]) < sizes[0] and sum(sizes[1:]) < 5 * sizes[0]


def test_grades_hold_on_unseen_documents(spark):
    rng = random.Random(6)
    words = ["".join(rng.choice("abcdefgh") for _ in range(5)) for _ in range(500)]

    def text(grade):  # made up: grade 0 repeats itself, grade 1 holds a marked word
        own = [rng.choice(words) for _ in range(40)]
        if grade == 0:
            own = [w for w in own[:10] for _ in range(4)]
        if grade == 1:
            own[rng.randrange(40)] = rng.choice(["zugly", "zuglier", "zugliest"])
        return " ".join(own)

    grades = {i: i % 3 for i in range(900)}
    docs = table(spark, {i: text(g) for i, g in grades.items()})
    ratings = spark.createDataFrame([(i, g if i else None) for i, g in grades.items() if i < 600], "doc_id long, grade int")
    model = train_grade_model(docs, ratings)
    unseen = grade_documents(docs.where("doc_id >= 600"), model).collect()
    assert len(unseen) == 300
    assert np.mean([r.kept == (grades[r.doc_id] == 2) for r in unseen]) > 0.97
    blank = grade_documents(table(spark, {1: None, 2: ""}, repeat=(1,)), model).collect()
    assert len(blank) == 3 and len({r.tail_probability for r in blank}) == 1
    assert grade_documents(table(spark, {}), model).count() == 0


def test_mixing_meets_its_targets(spark):
    rng = random.Random(8)
    rows = [(i, " ".join(rng.choice(["der", "die", "und"] if i % 4 == 0 else ["the", "and", "of"]) for _ in range(50)),
             None if i % 10 == 9 else "de" if i % 4 == 0 else "en") for i in range(400)]
    docs = spark.createDataFrame(rows + [(400, None, "en"), (401, "", None)], "doc_id long, text string, lang string")
    rates = mixing_rates(docs, targets={"en": 0.5, "de": 0.5})
    totals = rates.select(*[F.sum(F.col("rate") * F.col("tokens") * F.col("posterior")[k]) for k in (0, 1)]).first()
    assert totals[0] == pytest.approx(10_000, rel=1e-3) and totals[1] == pytest.approx(10_000, rel=1e-3)
    assert rates.where("rate < 0 OR abs(copies - rate) >= 1").count() == 0 and rates.count() == 402
    assert mixing_rates(docs, least_rate=1.0).where("copies < 1").count() == 0
    assert mixing_rates(docs.limit(0)).count() == 0


def test_mixing_honours_rare_domains_and_refuses_unknown_ones(spark):
    words = {"en": "the and of", "de": "der die und", "fr": "le la et"}
    rows = [(i, " ".join([words[d]] * 20), d) for i in range(600) for d in ["fr" if i < 3 else "de" if i % 4 == 0 else "en"]]
    docs = spark.createDataFrame(rows, "doc_id long, text string, lang string")
    rates = mixing_rates(docs, targets={"en": 0.5, "de": 0.4, "fr": 0.1}, max_labelled=10)
    assert rates.where("domain = 'fr'").agg(F.sum(F.col("rate") * F.col("tokens"))).first()[0] == pytest.approx(3600, rel=0.1)
    with pytest.raises(ValueError, match="it"):
        mixing_rates(docs, targets={"en": 0.5, "it": 0.5})
    with pytest.warns(UserWarning, match="off its targets"):
        mixing_rates(docs, targets={"en": 0.5, "de": 0.5}, least_rate=1.0, total_tokens=10.0, steps=3)


def test_pipeline_keeps_columns_and_leaves_no_copies(spark, small_dir):
    from corpus_pipeline import STAGES
    docs = spark.read.parquet(f"{small_dir}/documents.parquet")
    columns, kept = docs.columns, [docs.count()]
    for name, stage in STAGES[:-1]:
        path = fresh_path(spark, "stage")
        stage(spark, docs, small_dir).write.parquet(path)
        docs = spark.read.parquet(path)
        assert docs.columns == columns
        kept.append(docs.select("doc_id").distinct().count())
    assert kept[0] > kept[1] >= kept[2] >= kept[3] == kept[4] > 0
    packed = STAGES[-1][1](spark, docs, small_dir)
    assert packed.where("piece = 0").count() == docs.count()


def test_pipeline_result_outlives_its_intermediate_tables(spark, small_dir):
    import corpus_pipeline
    packed = corpus_pipeline.run(spark, small_dir)
    pieces = packed.groupBy("sequence_id").agg(F.sum("length").alias("n"), F.max(F.col("offset") + F.col("length")).alias("end"))
    assert packed.count() > 0 and pieces.where("n <> end OR n > 2048").count() == 0


def test_words_of_any_length_take_bounded_memory(monkeypatch):
    monkeypatch.setattr(tokens, "CACHED_BYTES", 100_000)
    tokenizer = WordTokenizer(tokenizer_path())
    whole = WordTokenizer(tokenizer_path())._tokenizer
    for k in range(8):
        texts = ["abcdefgh" * 3000 + str(k), f"short words {k}"]
        assert tokenizer.encode(texts) == [
            np.array(whole.encode(t, add_special_tokens=False).ids, "<u4").tobytes() for t in texts]
        assert sum(len(w) for w in tokenizer._known) <= 25_000
