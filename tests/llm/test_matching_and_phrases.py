"""Near duplicates, token alignment and phrases against plain versions, on texts made up for the tests."""

import hashlib
import random
import re
from collections import Counter, defaultdict

import numpy as np
import pyarrow as pa
import pytest

from staffgauge.llm import alignment, collocations, minhash, set_join

DOCS = "doc_id long, text string, lang string, key long, part int, n string, id string"
ODD = [None, "", " ", "\n", "one", "One two", "Ünïcode  café, a×, b", "it's <|endoftext|> here ", "▁ mark", "x" * 30_000, "北京大学 的学生", "a\tb\x00c"]

collocations_schema = pa.schema(
    {"prefix": pa.list_(pa.int64()), "slice": pa.int32(), "next": pa.list_(pa.int64()), "n": pa.list_(pa.int64())}
)


def lower(text):
    return re.sub("[A-Z]+", lambda m: m[0].lower(), text or "")


@pytest.fixture(scope="module")
def texts():
    rng = random.Random(3)

    def text(n):
        return " ".join("".join(rng.choices(("ba", "be", "bi", "do", "da"), k=2)) for _ in range(n))

    base = [text(rng.randint(3, 200)) for _ in range(25)]
    form, near = text(120).split(), []
    for _ in range(40):  # copies of one form, each with a stretch of its own
        at, size = rng.randrange(100), rng.randint(1, 20)
        near.append(" ".join([*form[:at], *text(size).split(), *form[at + size :]]))
    return ODD + base + base[:3] * 3 + near


@pytest.fixture(scope="module")
def docs(spark, texts):
    rows = [(i, t, ("en", None, "de")[i % 3], 1, 2, "n", "id") for i, t in enumerate(texts)]
    return spark.createDataFrame(rows, DOCS).repartition(3)


@pytest.mark.parametrize("task_shingles", [1_000_000, 400])
@pytest.mark.parametrize(("words", "percent"), [(3, 85), (5, 80)])
def test_minhash_groups_match_comparing_all_pairs(docs, texts, words, percent, task_shingles):
    sets = []
    for text in texts:
        own = re.findall(r"[^\x20\x09-\x0D]+", lower(text))
        sets.append({tuple(own[i : i + words]) for i in range(max(1, len(own) - words + 1))} if own else set())
    group = list(range(len(sets)))
    for i, x in enumerate(sets):
        for j, y in enumerate(sets[:i]):
            if x and y and 100 * len(x & y) >= percent * len(x | y) and group[i] != group[j]:
                a, b = sorted((group[i], group[j]))
                group = [a if g == b else g for g in group]
    rows = minhash.minhash_groups(docs, words, percent, task_shingles).collect()
    want = {(i, len(x), group[i], group[i] == i) for i, x in enumerate(sets)}
    assert len(rows) == len(texts) and {tuple(r) for r in rows} == want


def test_groups_of_rows_without_ids(spark):
    text = "the same words in each of these rows"
    rows = [(None, text), (None, text), (7, text), (7, text), (9, text), (None, "words of its own"), (None, None)]
    found = minhash.minhash_groups(spark.createDataFrame(rows, "doc_id long, text string")).collect()
    count = Counter((r.doc_id, r.component_id, r.kept) for r in found)
    assert count == {(None, 7, False): 2, (7, 7, True): 2, (9, 7, False): 1, (None, None, True): 2}


def test_every_coordinate_estimates_similarity():
    rng = np.random.default_rng(1)
    pool = rng.integers(0, 2**64, 1500, np.uint64)
    signed = minhash.signatures(np.concatenate([pool[:1000], pool[500:]]), np.array([0, 1000, 2000]), 4000)
    assert abs((signed[0] == signed[1]).mean() - 1 / 3) < 0.03


def plain_alignment(text, first, second):
    """Ids, groups and linked pairs by comparing every two tokens."""
    spaced = (" " + (text or "")).encode()
    a = first.library.encode(spaced.decode(), add_special_tokens=False).ids
    b = second.library.model.encode(text or "")
    spans = []
    for vocabulary, ids in ((first, a), (second, b)):
        parts = [vocabulary.bytes[vocabulary.begins[i] :][: vocabulary.sizes[i]].tobytes() for i in ids]
        if not text or b"".join(parts) != spaced:
            return [], [], "", Counter()
        ends = np.cumsum([len(x) for x in parts]).tolist()
        spans.append([(i, e - len(x), e) for i, x, e in zip(ids, parts, ends, strict=True)])
    groups, last = [], 0
    for end in sorted({e for *_, e in spans[0]} & {e for *_, e in spans[1]}):
        groups.append("|".join(",".join(str(i) for i, _, e in side if last < e <= end) for side in spans))
        last = end
    links = Counter((i, j) for i, s, e in spans[0] for j, t, f in spans[1] if s < f and t < e)
    return a, b, ";".join(groups), links


@pytest.mark.parametrize("broadcast_pairs", [1_000_000, 1])
def test_alignment_matches_comparing_all_tokens(docs, texts, broadcast_pairs):
    names = "byte_bpe_50k.json", "piece_bpe_32k.model"
    plain = [plain_alignment(t if t is None or len(t) < 9000 else t[:50], *map(alignment.Vocabulary.named, names)) for t in texts]
    counts, best = Counter(), defaultdict(int)
    for *_, links in plain:
        counts.update(links.keys())
    for (i, _), n in counts.items():
        best[i] = max(best[i], n)
    short = docs.selectExpr("doc_id", "if(length(text) < 9000, text, left(text, 50)) text", "key", "n")
    rows = {r.doc_id: r for r in alignment.align_tokens(short, *names, broadcast_pairs).collect()}
    assert len(rows) == len(texts)
    for i, (a, b, groups, links) in enumerate(plain):
        n_best = sum(n for x, n in links.items() if counts[x] == best[x[0]])
        total = sum(n * counts[x] for x, n in links.items())
        digest = hashlib.sha256(groups.encode()).hexdigest() if groups else ""
        n_groups = groups.count(";") + 1 if groups else 0
        assert tuple(rows[i]) == (i, len(a), len(b), n_groups, sum(links.values()), n_best, total, digest)


def test_stretches_are_skipped_at_each_shift():
    a = [*range(10, 1000, 10), 1003, 1007, 1010, *range(1020, 2000, 10)]
    b = [*range(10, 500, 10), 505, *range(510, 1000, 10), 1010, *range(1020, 2000, 10)]
    first_a, last_a, first_b, last_b = alignment.align(a, b)
    assert [a[i] for i in last_a] == [b[i] for i in last_b] == [510, 1010]
    assert [a[i] for i in first_a] == [500, 1003] and [b[i] for i in first_b] == [505, 1010]


def plain_phrases(rows, least, top):
    counts, total, found = Counter(), Counter(), defaultdict(list)
    for text, lang in rows:
        lang = "und" if lang is None else lang
        for piece in re.split(r"[.,;:!?\x0A-\x0D]", lower(text)):
            words = re.findall(r"[^\x20\x09]+", piece)
            total[lang] += len(words)
            counts.update((lang, tuple(words[i : i + n])) for n in range(1, 6) for i in range(len(words) - n + 1))
    often = {k: a for k, a in counts.items() if a >= least and len(k[1]) > 1}
    for (lang, words), a in often.items():
        inside = (w for (x, w), n in often.items() if x == lang and len(w) > len(words) and n >= a)
        if any(words == w[i : i + len(words)] for w in inside for i in range(len(w) - len(words) + 1)):
            continue
        cuts = []
        for k in range(1, len(words)):
            left, right = counts[lang, words[:k]], counts[lang, words[k:]]
            cuts.append((1000 * a * total[lang] // (left * right), k, left, right))
        score, _, left, right = min(cuts)
        found[lang].append((-score, -a, " ".join(words).encode(), left, right, total[lang]))
    return {
        (lang, rank + 1, p.decode(), -a, left, right, n, -score)
        for lang, own in found.items()
        for rank, (score, a, p, left, right, n) in enumerate(sorted(own)[:top])
    }


def test_phrases_match_counting_all_of_them(docs):
    rows = [(r.text, r.lang) for r in docs.collect()]
    for least, top in ((4, 2000), (9, 5)):
        found = [tuple(r) for r in collocations.collocations(docs, least, top).collect()]
        want = plain_phrases(rows, least, top)
        assert len(found) == len(want) > 0 and set(found) == want


def test_stripes_merge_alike_in_any_portions(monkeypatch):
    rng = random.Random(4)
    phrases = np.array([[rng.randint(1, 9), rng.randint(1, 9), rng.randint(0, 40)] for _ in range(5000)], np.uint64)
    want = Counter(map(tuple, phrases.tolist()))
    for gathered in (1_000_000, 30):
        monkeypatch.setattr(collocations, "GATHERED", gathered)
        stripes = []
        for part in np.array_split(phrases, 7):
            own = collocations.Stripes(2)
            own.add(part, np.ones(len(part), np.int64))
            stripes += [row for batch in own.batches() for row in batch.to_pylist()]
        stripes.sort(key=lambda row: row["prefix"])
        batches = [pa.RecordBatch.from_pylist(stripes[i : i + 9], collocations_schema) for i in range(0, len(stripes), 9)]
        found, totals = {}, Counter()
        for batch in collocations._merge_stripes(3)(iter(batches)):
            for row in batch.to_pylist():
                if row["next"] == collocations.OTHER:
                    totals[tuple(row["prefix"])] += row["n"]
                else:
                    found[*row["prefix"], row["next"]] = row["n"]
        assert found == {k: n for k, n in want.items() if n >= 3 and k[2]}
        assert totals == sum((Counter({k[:2]: n}) for k, n in want.items()), Counter())


def test_phrase_scores_of_huge_counts_are_exact(spark):
    a, n, left, right = 10**15 + 1, 10**17 + 3, 10**16 + 7, 10**16 + 9
    sql = f"SELECT (CAST({a} AS DECIMAL(19,0)) * CAST({n} AS DECIMAL(19,0)) * 1000) DIV (CAST({left} AS DECIMAL(19,0)) * CAST({right} AS DECIMAL(19,0)))"
    assert spark.sql(sql).first()[0] == 1000 * a * n // (left * right)


def test_empty_tables(docs):
    none = docs.where("doc_id < 0")
    assert minhash.minhash_groups(none).count() == 0
    assert alignment.align_tokens(none, "byte_bpe_50k.json", "piece_bpe_32k.model").count() == 0
    assert collocations.collocations(none).count() == 0


def test_other_columns_of_the_documents_stay_as_they_are(spark):
    names = ["set_id", "blank", "other_id", "other_set", "id", "root", "first", "no_id", "n"]
    text = "a form letter with as many words as a shingle needs"
    rows = [(i, t, *(f"{c}{i}" for c in names)) for i, t in enumerate([text, text, None, "", "alone"])]
    docs = spark.createDataFrame(rows, "doc_id long, text string, " + ", ".join(f"`{c}` string" for c in names))
    kept = set_join.keep_one_of_each(docs)
    assert kept.columns == docs.columns
    assert sorted(map(tuple, kept.collect())) == [r for r in rows if r[0] != 1]


def test_form_letters_are_grouped_exactly(docs, texts):
    for words, percent in ((3, 90), (5, 80)):
        want = {r.doc_id: r.component_id for r in minhash.minhash_groups(docs, words, percent).collect()}
        found = {r.doc_id: r.component_id for r in set_join.similar_groups(docs, words, percent).collect()}
        assert found == want
