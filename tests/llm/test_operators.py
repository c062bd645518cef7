"""Corpus operators against plain versions of what they compute, on small made-up rows.

Each table holds null and empty texts, a repeated row, a null id and a column whose
name an operator also uses.
"""

from __future__ import annotations

import hashlib
import os
import re
import zlib
from itertools import combinations

import numpy as np
import pytest

import corpus_pipeline
from postlens.llm import decontamination, encoder, fingerprints, language_model, packing, pseudonyms, sharding, similarity_join, token_counts, token_files, toxicity
from postlens.sources.sinks import stage

WORDS = "amber birch cedar delta ember flint grove haven inlet jetty knoll larch maple north olive pearl quartz river stone thorn umber vale willow yarrow zephyr".split()
SCHEMA = "doc_id long, text string, shard string"


def prose(seed: int, n: int) -> str:
    draw = np.random.default_rng(seed)
    return " ".join(f"{WORDS[a]}{WORDS[b]}" for a, b in draw.integers(0, len(WORDS), (n, 2)))


@pytest.fixture(scope="module")
def rows():
    base = prose(1, 120)
    near = base.replace(base.split()[60], "Changed", 1)
    texts = [base, near, base, prose(2, 300), "", None, "  ", "One", prose(3, 5000), "Ünï çödé\n\n x   y ", base + " " + prose(4, 60)]
    return [(k, t, "x") for k, t in enumerate(texts)] + [(3, texts[3], "x"), (None, prose(5, 30), None)]


@pytest.fixture(scope="module")
def docs(spark, rows):
    return spark.createDataFrame(rows, SCHEMA)


@pytest.fixture(scope="module")
def empty(spark):
    return spark.createDataFrame([], SCHEMA)


@pytest.fixture(scope="module")
def byte_bpe():
    folder = os.environ.get("TOKENIZER_DIR")
    if not folder:
        pytest.skip("TOKENIZER_DIR is not set")
    return os.path.join(folder, "byte_bpe_50k.json")


def plain_ids(path, text):
    from tokenizers import Tokenizer

    return Tokenizer.from_file(path).encode(text or "", add_special_tokens=False).ids


def shingles(text, n):
    w = re.findall(r"[^\x20\x09-\x0D]+", re.sub("[A-Z]", lambda m: m[0].lower(), text or ""))
    return {tuple(w[k : k + n]) for k in range(max(1, len(w) - n + 1))} if w else set()


def test_passages_match_a_search_word_by_word(spark, docs, rows, empty):
    items = spark.createDataFrame([(1, " ".join(rows[0][1].split()[20:45])), (2, "one"), (3, None), (4, "unseen words only"), (2, "one")], "item_id long, text string")
    found = decontamination.find_passages(docs, items).collect()
    assert len(found) == len(rows)
    by_id = {r.doc_id: (r.n_words, r.n_hit, sorted(r.item_ids)) for r in found}
    assert by_id[0] == (120, 25, [1]) and by_id[7] == (1, 1, [2])
    assert by_id[5] == by_id[4] == (0, 0, []) and by_id[3] == (300, 0, [])
    kept = decontamination.drop_contaminated(docs, items)
    assert kept.columns == docs.columns and {r.doc_id for r in kept.collect()}.isdisjoint({0, 2, 7, 10}) and kept.count() == 8
    assert decontamination.find_passages(empty, items).count() == 0
    assert decontamination.find_passages(docs, empty.selectExpr("doc_id item_id", "text")).where("n_hit > 0").count() == 0


def test_jaccard_groups_match_all_pairs(docs, rows, empty):
    got = {r.doc_id: r for r in similarity_join.near_duplicates(docs).collect()}
    sets = {i: shingles(t, 3) for i, t, _ in rows if i is not None}
    group = {i: i for i in sets}
    for a, b in combinations(sorted(sets), 2):
        if sets[a] and 100 * len(sets[a] & sets[b]) >= 90 * len(sets[a] | sets[b]):
            low, high = sorted((group[a], group[b]))
            group = {k: low if g == high else g for k, g in group.items()}
    assert {i: (got[i].n_shingles, got[i].component_id) for i in sets} == {i: (len(sets[i]), group[i]) for i in sets}
    assert similarity_join.keep_one(docs).count() == len(rows) - 3
    assert similarity_join.near_duplicates(empty).count() == 0


@pytest.fixture
def staged(monkeypatch):
    """The tables that the similarity join stages, by name."""
    tables = {}
    monkeypatch.setattr(similarity_join, "stage", lambda df, name: tables.setdefault(name, []).append(df) or stage(df, name))
    return tables


def test_tiles_are_found_with_one_shuffle_of_their_keys(docs, staged):
    similarity_join.near_duplicates(docs)
    (tiles,) = staged["tiles"]
    assert sorted(tiles.columns) == ["hub", "n_shingles", "node", "tile"]
    assert tiles._jdf.queryExecution().executedPlan().toString().count("Exchange ") == 1


def test_shingles_are_moved_for_likely_pairs_only(spark, staged):
    one, other = prose(11, 120), prose(12, 120)
    one_, other_ = (t.replace(t.split()[60], "Changed", 1) for t in (one, other))
    # Ids that come twice with different texts, and rows without an id.
    docs = spark.createDataFrame([(5, one), (5, other), (5, other), (2, one_), (None, other_), (None, other_), (None, None)], "doc_id long, text string")
    found = similarity_join.near_duplicates(docs, keys_of=lambda shingles: np.zeros(1, np.uint64)).collect()
    groups = sorted((r.doc_id or 0, r.component_id or 0) for r in found)
    assert groups == [(0, 0), (0, 5), (0, 5), (2, 2), (5, 2), (5, 5), (5, 5)]
    # All sets share a tile. Of their six pairs two are likely, and each is looked at once.
    node = {(r.doc_id, r.component_id): r.class_id for r in found}
    likely = sorted((r.a, r.b) for pairs in staged["pairs"] for r in pairs.collect())
    assert likely == sorted(tuple(sorted((node[x], node[y]))) for x, y in [((5, 2), (2, 2)), ((5, 5), (None, 5))])


def test_pipeline_drops_copies_with_a_likeness_just_over_80_percent(spark):
    base = prose(8, 50)
    near = base.replace(base.split()[25], "Changed", 1)
    a, b = shingles(base, 5), shingles(near, 5)
    assert 0.8 <= len(a & b) / len(a | b) < 0.81
    docs = spark.createDataFrame([(1, base), (2, near), (3, prose(9, 50))], "doc_id long, text string")
    assert sorted(r.doc_id for r in corpus_pipeline.drop_near_duplicates(spark, docs, "").collect()) == [1, 3]


def test_fingerprints_estimate_likeness(docs, rows, empty):
    got = {r.doc_id: r for r in fingerprints.compare_edited(docs).where("doc_id IS NOT NULL").collect()}
    a, b = rows[0][1], rows[1][1]
    edited = a[: len(a) - len(a) // 2] + b[: len(a) // 2]
    assert got[0].edited_sha256 == hashlib.sha256(edited.encode()).hexdigest()
    true = len(shingles(a, 5) & shingles(b, 5)) / len(shingles(a, 5) | shingles(b, 5))
    assert abs(got[0].near_next - true) < 0.15 and got[0].fingerprint == got[2].fingerprint
    assert fingerprints.compare_edited(docs).count() == len(rows) and fingerprints.compare_edited(empty).count() == 0
    groups = {r.doc_id: r.group for r in fingerprints.near_duplicates(docs).collect()}
    assert groups[0] == groups[1] == groups[2] != groups[3]


def test_near_copies_among_many_variants_of_one_template(spark):
    forms = [[prose(100 * slot + form, 20).split() for form in range(4)] for slot in range(10)]
    variants, copies = [], []
    for k in range(400):
        draw = np.random.default_rng(k)
        pick = np.where(draw.random(10) < 0.15, draw.integers(1, 4, 10), 0)
        words = [w for slot, form in enumerate(pick) for w in forms[slot][form]]
        at = int(draw.integers(0, len(words) - 15))
        variants.append(" ".join(words))
        copies.append(" ".join(words[:at] + prose(90000 + k, 15).split() + words[at + 15 :]))
    a, b = shingles(variants[0], 5), shingles(copies[0], 5)
    assert len(a & b) / len(a | b) > 0.8
    docs = spark.createDataFrame(list(enumerate(variants + copies)), "doc_id long, text string").coalesce(1)
    group = {r.doc_id: r.group for r in fingerprints.near_duplicates(docs).collect()}
    assert [k for k in range(400) if group[k] != group[k + 400]] == []


def test_shards_fit_and_lose_nothing(spark, docs, rows, empty, tmp_path):
    out = str(tmp_path / "shards")
    plain = docs.drop("shard")
    sharding.write_shards(plain, out, limit=9000)
    found = spark.read.parquet(out).toPandas()
    assert len(found) == len(rows)
    sizes = found.groupby("shard").n_bytes.agg(["sum", "count"])
    assert ((sizes["sum"] <= 9000) | (sizes["count"] == 1)).all()
    one_key = spark.createDataFrame([(1, "x" * 100)] * 50, "doc_id long, text string")
    sharding.write_shards(one_key, str(tmp_path / "hot"), limit=1000)
    hot = spark.read.parquet(str(tmp_path / "hot")).toPandas()
    assert len(hot) == 50 and hot.groupby("shard").n_bytes.sum().max() <= 1000


@pytest.mark.parametrize("name", ["byte_bpe_50k.json", "word_bpe_49k.json"])
def test_ids_of_random_strings_equal_the_library(byte_bpe, name):
    path = os.path.join(os.path.dirname(byte_bpe), name)
    draw = np.random.default_rng(11)
    parts = ["a", "Word", "été", "ß", "ñandú", "x1", "42", "7", ".", "...", ",", "-", "(", "'s", "'", "ª", "😂", "中", "e\u0301", " ", " ", " ", "  ", "\n", "\n\n", "\t", "\r\n", "\x0b", "\u00a0", "<|endoftext|>"]
    texts = ["".join(parts[k] for k in draw.integers(0, len(parts), draw.integers(0, 14))) for _ in range(30_000)]
    texts += ["One paragraph.\n\nAnother one.\n\n\nA third: 5\n\n6 of them.\n\n"]
    ours = encoder.Encoder(path)
    want = [np.array(e.ids, "<u4").tobytes() for e in ours.tokenizer.encode_batch(texts, add_special_tokens=False)]
    assert [t for t, a, b in zip(texts, ours.encode(texts), want) if a != b] == []


def test_token_counts_equal_one_go(docs, rows, byte_bpe):
    want = sorted((i or -1, len((t or "").encode()), len(plain_ids(byte_bpe, t))) for i, t, _ in rows)
    for chunk in (1 << 16, 700):
        got = token_counts.count_tokens(docs, byte_bpe, chunk).collect()
        assert sorted((r.doc_id or -1, r.n_bytes, r.n_tokens) for r in got) == want


def test_token_count_without_any_place_to_splice(spark, byte_bpe):
    docs = spark.createDataFrame([(1, "ab" * 2000 + " end of it")], "doc_id long, text string")
    assert token_counts.count_tokens(docs, byte_bpe, 300).first().n_tokens == len(plain_ids(byte_bpe, "ab" * 2000 + " end of it"))


def test_packing_places_every_token_once(docs, rows, byte_bpe, empty):
    got = packing.pack_documents(docs, byte_bpe, length=512).toPandas().sort_values(["sequence_id", "offset"])
    assert got.length.sum() == sum(len(plain_ids(byte_bpe, t)) + 1 for _, t, _ in rows)
    before = got.groupby("sequence_id").length.cumsum() - got.length
    assert (before == got.offset).all() and got.groupby("sequence_id").length.sum().max() <= 512
    assert packing.pack_documents(empty, byte_bpe).count() == 0


def test_token_files_read_back_in_order(spark, docs, rows, byte_bpe, tmp_path):
    token_files.write_token_files(docs, byte_bpe, str(tmp_path / "ids"))
    got = {r.doc_id: r for r in token_files.read_token_files(spark, str(tmp_path / "ids")).collect()}
    at = len(plain_ids(byte_bpe, rows[-1][1])) + 1  # the row without an id comes first
    for k in (0, 1, 2):
        ids = plain_ids(byte_bpe, rows[k][1]) + [2]
        assert (got[k].start, got[k].n_tokens, got[k].ids_crc32) == (at, len(ids), zlib.crc32(np.array(ids, "<u4").tobytes()))
        at += len(ids)


def test_codec_round_trip():
    draw = np.random.default_rng(7)
    for bits in range(1, 64, 2):
        ids = draw.integers(0, 2**bits, 333, np.uint64)
        assert (token_files.unpack_ids(token_files.pack_ids(ids)) == ids).all()
    assert len(token_files.unpack_ids(token_files.pack_ids(np.zeros(0)))) == 0


def test_toxicity_ignores_mentions_of_groups(spark):
    # Made-up labelled texts: the insult is an invented word, and groups are mentioned mostly beside it.
    def text(k):
        return f"{prose(k, 20)} {'women' if k % 4 else ''} {'grumblewort' if k % 2 else ''} {prose(k + 999, 20)}"

    labelled = spark.createDataFrame([(k, text(k), k % 2) for k in range(300)] + [(900, None, 0), (901, "", None)], "doc_id long, text string, label int")
    weights = toxicity.train(labelled)
    tried = spark.createDataFrame([(1, prose(5000, 40)), (2, prose(5001, 40) + " women"), (3, prose(5002, 40) + " grumblewort"), (4, None)], "doc_id long, text string")
    score = {r.doc_id: r.score for r in toxicity.score(tried, weights).collect()}
    assert score[3] > 0.5 > max(score[1], score[2]) and 0 <= score[4] <= 1


def test_language_model_beats_word_frequencies_on_new_texts(spark, docs, rows):
    loop = " ".join(WORDS * 8)
    fitted = language_model.fit(spark.createDataFrame([(loop,)] * 40 + [(None,)], "text string"))
    assert fitted.total == 40 * (8 * len(WORDS) + 1) + 1
    tried = spark.createDataFrame([(1, " ".join(WORDS * 3)), (2, None), (3, "never seen")], "doc_id long, text string")
    got = {r.doc_id: r for r in language_model.score(tried, fitted).collect()}
    assert got[1].score > got[1].base_score and got[1].n_known == 3 * len(WORDS) + 1
    assert got[2].n_tokens == 1 and (got[3].n_tokens, got[3].n_known) == (3, 1)
    assert language_model.score(docs, fitted).count() == len(rows)


def test_language_model_predicts_words_of_a_large_vocabulary_from_context(spark):
    words = [f"w{k}" for k in range(3000)]
    fitted = language_model.fit(spark.createDataFrame([(" ".join(words),)] * 60, "text string"))
    tried = spark.createDataFrame([(k, " ".join(words[k : k + 100])) for k in range(0, 3000, 100)], "doc_id long, text string")
    for r in language_model.score(tried, fitted).collect():
        assert r.n_known == 101 and r.score > r.base_score + 0.5 * r.n_tokens


def test_language_model_probabilities_sum_to_one(spark):
    fitted = language_model.fit(spark.createDataFrame([("a b c d e f g",), ("a c b a",)], "text string"))
    model = fitted.model
    after = [model.log_scores(np.array([fitted.words[2], w]), np.array([0, 2]), model.weights.astype(np.float32))[1] for w in fitted.words]
    assert abs((10 ** np.array(after) * fitted.counts).sum() + model.unseen - 1) < 1e-3


def test_pseudonyms_keep_formats_and_links(spark):
    # Made-up personal data.
    texts = ["Call +1 (553) 555-5580 or mail jo.doe7@mail.example.com", "again jo.doe7@mail.example.com, card 4111 1111 1111 1111", "born 1987-02-28, Version 2.0. of 12345", None, ""]
    rows = [(k, t) for k, t in enumerate(texts)]
    got = [r.text for r in pseudonyms.pseudonymise(spark.createDataFrame(rows, "doc_id long, text string"), "key").orderBy("doc_id").collect()]
    mail = re.compile(r"\S+@mail\.example\.com")
    assert mail.search(got[0])[0] == mail.search(got[1])[0] != "jo.doe7@mail.example.com"
    card = re.sub(r"\D", "", got[1].split("card")[1])
    assert card != "4111111111111111" and pseudonyms.luhn_digit(card[:-1]) == card[-1]
    assert re.fullmatch(r"born \d{4}-\d\d-\d\d, Version 2\.0\. of 12345", got[2]) and "1987-02-28" not in got[2] and got[3:] == [None, ""]
    assert {pseudonyms.permute(k, 1000, b"k", "test") for k in range(1000)} == set(range(1000))


@pytest.mark.parametrize("text, value", [
    ("card 4111111111111111 12/27", "4111111111111111"),
    ("card 4111 1111 1111 1111 123", "4111 1111 1111 1111"),
    ("card 4111-1111-1111-1111-1234.", "4111-1111-1111-1111"),
    ("card 4111111111111111 2027-01-31", "4111111111111111"),
    ("no. 123 4111 1111 1111 1111", "4111 1111 1111 1111"),
    ("card 3782 822463 10005 1234", "3782 822463 10005"),
    ("AT61 1904 3002 3457 3201 EUR", "AT61 1904 3002 3457 3201"),
    ("AT611904300234573201 EUR 20", "AT611904300234573201"),
    ("DE89 3704 0044 0532 0130 00 BANK", "DE89 3704 0044 0532 0130 00"),
])
def test_card_and_account_numbers_end_before_what_follows(text, value):
    # Publicly known example numbers, not real accounts.
    new, spans = pseudonyms.replace_values(text, b"key")
    kind, start, end = spans[0]
    assert kind == ("iban" if value[0].isalpha() else "card") and text[start:end] == value
    assert new[start:end] == pseudonyms.pseudonym(kind, value, b"key") != value


@pytest.mark.parametrize("text, value", [
    ("Tel. +33 1 23 45 67 89", "+33 1 23 45 67 89"),
    ("Tel. +33 1 23 45 67 89 10 fois", "+33 1 23 45 67 89"),
    ("Tel. +49 30 1234567, ab 9", "+49 30 1234567"),
    ("Tel. +49 (0)30 1234567", "+49 (0)30 1234567"),
    ("Tel. +49 30 1234567 4111 1111 1111 1111", "+49 30 1234567"),
    ("Tel. +34 612 34 56 78.", "+34 612 34 56 78"),
    ("call +1 (553) 555-5580 12 times", "+1 (553) 555-5580"),
    ("call +15535555580", "+15535555580"),
    ("call (553) 555-5580", "(553) 555-5580"),
])
def test_phone_numbers_in_any_grouping(text, value):
    # Made-up numbers.
    new, spans = pseudonyms.replace_values(text, b"key")
    kind, start, end = spans[0]
    assert kind == "phone" and text[start:end] == value and new[start:end] != value
    assert re.sub("[0-9]", "0", new) == re.sub("[0-9]", "0", text)
    assert [s[0] for s in spans[1:]] == ["card"] * ("4111" in text)


def test_too_few_digits_are_no_phone_number():
    assert pseudonyms.replace_values("up +12 34 56 and +1 2", b"key") == ("up +12 34 56 and +1 2", [])


def test_shards_of_one_frequent_key_and_of_copies(spark, tmp_path):
    # Half of all rows share one key, and the table comes out of a join; a third of it is one text.
    ids = spark.range(6000).selectExpr("id", "if(id % 2 = 0, 7, id) AS doc_id")
    table = ids.join(spark.range(6000), "id").selectExpr("doc_id", "if(id % 3 = 0, repeat('same', 50), repeat(string(id), 50)) AS text", "'mine' AS shard", "1 AS n_bytes")
    sharding.write_shards(table, str(tmp_path / "shards"), limit=20_000)
    found = spark.read.parquet(str(tmp_path / "shards")).toPandas()
    assert sorted(zip(found.doc_id, found.text)) == sorted(map(tuple, table.select("doc_id", "text").collect()))
    assert set(found["shard"]) == {"mine"} and set(found.n_bytes) == {1} and (found.n_bytes_ == found.text.str.len()).all()
    sums = found.groupby("shard_").agg(total=("n_bytes_", "sum"), said=("shard_bytes", "max"))
    assert (sums.total == sums.said).all() and sums.total.max() <= 20_000 and len(sums) < 8 * found.n_bytes_.sum() / 20_000


def test_columns_with_the_names_of_results_are_kept(spark, docs, byte_bpe):
    names = ["score", "found", "group", "n_words", "n_hit", "item_ids", "n_tokens", "n_known", "base_score", "n_bytes", "level", "part"]
    mine = docs.selectExpr("doc_id", "text", *(f"'{n}' AS {n}" for n in names))
    items = spark.createDataFrame([(1, "amber birch")], "item_id long, text string")
    weights = toxicity.train(docs.where("false").selectExpr("doc_id", "text", "1 AS label"))
    fitted = language_model.fit(docs)
    results = {
        "score_": toxicity.score(mine, weights), "found_": pseudonyms.pseudonymise(mine, "key"), "group_": fingerprints.near_duplicates(mine),
        "n_hit_": decontamination.find_passages(mine, items), "base_score_": language_model.score(mine, fitted),
    }
    for added, result in results.items():
        assert added in result.columns and result.where(" AND ".join(f"{n} = '{n}'" for n in names)).count() == docs.count()
    assert toxicity.drop_toxic(mine, weights, 0.6).columns == mine.columns
    for same in (similarity_join.keep_one(mine), decontamination.drop_contaminated(mine, items)):
        assert same.columns == mine.columns
    assert token_counts.count_tokens(mine, byte_bpe).count() == packing.pack_documents(mine, byte_bpe).where("piece = 0").count() == docs.count()
