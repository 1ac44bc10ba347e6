"""Near duplicates, mixing, packing, token counts and files, scores and the pipeline, on small made-up corpora."""

import io
import random
import zlib

import numpy as np
import pyarrow as pa
import pytest
from pyspark.sql import functions as F
from tokenizers import Tokenizer, models

from pitchlog.llm import bpe, id_coder, mixing, near_duplicates, packing, ppm, quality_classifier, token_counts, token_files

SCHEMA = "doc_id long, text string, lang string, source string, n_chars long"
ODD = [None, "", " ", "word", "  two  spaces \n and more kinds ", "<|endoftext|> in a text", "long " * 9_000, "é😀" * 50]


def _corpus(seed=1, n=120):
    rng = random.Random(seed)
    words = ["".join(rng.choice("abcdefghij") for _ in range(rng.randint(2, 8))) for _ in range(400)]
    return [" ".join(rng.choice(words) for _ in range(rng.randint(20, 120))) for _ in range(n)]


def _docs(spark, texts, sources=("a", "b", None)):
    return spark.createDataFrame([(i, t, "en", sources[i % len(sources)], 0) for i, t in enumerate(texts)], SCHEMA)


def _components(texts, width, percent):
    def grams(t):
        w = (t or "").lower().split()
        return {tuple(w[i : i + width]) for i in range(max(1, len(w) - width + 1))} if w else set()

    sets, parent = [grams(t) for t in texts], list(range(len(texts)))

    def root(i):
        while parent[i] != i:
            i = parent[i]
        return i

    for i, a in enumerate(sets):
        for j in range(i):
            both = len(a & sets[j])
            if both and 100 * both >= percent * (len(a) + len(sets[j]) - both):
                x, y = sorted((root(i), root(j)))
                parent[y] = x
    return {i: root(i) for i in range(len(texts))}


def test_near_duplicate_components_match_all_pairs(spark):
    texts, rng = _corpus(n=60), random.Random(2)
    for base in texts[:4]:
        for _ in range(25):
            words = base.split()
            words[rng.randrange(len(words))] = "changed"
            texts.append(" ".join(words))
    texts += [texts[0].upper()] * 30 + [None, "", "one word", "One Word"]
    rows = near_duplicates.near_duplicates(_docs(spark, texts), width=3, percent=85).collect()
    assert {r["doc_id"]: r["component_id"] for r in rows} == _components(texts, 3, 85)
    assert all(r["kept"] == (r["doc_id"] == r["component_id"]) for r in rows)
    left = near_duplicates.drop_near_duplicates(_docs(spark, texts))
    assert {r["doc_id"] for r in left.collect()} == set(_components(texts, 5, 80).values())


@pytest.mark.parametrize("block", [near_duplicates.BLOCK_DOCUMENTS, 300])
def test_large_groups_of_edited_copies_fall_into_their_exact_components(spark, monkeypatch, block):
    """Copies of one text with 2 to 13 changed words: most are not linked, and the rest must not fall apart."""
    monkeypatch.setattr(near_duplicates, "BLOCK_DOCUMENTS", block)
    rng, base, texts = random.Random(6), [f"w{i}" for i in range(200)], []
    for _ in range(4_000):
        words = list(base)
        for place in rng.sample(range(200), rng.randint(2, 13)):
            words[place] = f"x{rng.randrange(10**9)}"
        texts.append(" ".join(words))
    kept = np.zeros((len(texts), 198), np.float32)  # which shingles of the base text each copy still has
    sizes = np.zeros(len(texts))
    for i, text in enumerate(texts):
        words = text.split()
        kept[i] = [words[k : k + 3] == base[k : k + 3] for k in range(198)]
        sizes[i] = len({tuple(words[k : k + 3]) for k in range(198)})
    both = kept @ kept.T
    linked = 100 * both >= 85 * (sizes[:, None] + sizes[None, :] - both)
    np.fill_diagonal(linked, True)
    component = np.arange(len(texts))
    while ((low := np.where(linked, component[None, :], len(texts)).min(axis=1)) < component).any():
        component = low
    got = near_duplicates.near_duplicates(_docs(spark, texts), width=3, percent=85).toPandas().sort_values("doc_id")
    assert (got["component_id"].to_numpy() == component).all() and 1_000 < len(set(component)) < 3_900


def test_one_row_is_left_of_repeated_rows_and_of_copies_without_id(spark):
    a, b, c = _corpus(n=3)
    rows = [(7, a), (7, a), (3, a), (None, a), (5, b), (5, b), (None, c), (None, c), (8, ""), (8, ""), (9, None)]
    left = near_duplicates.drop_near_duplicates(spark.createDataFrame(rows, "doc_id long, text string"))
    assert left.columns == ["doc_id", "text"]
    assert {tuple(r) for r in left.collect()} == {(3, a), (5, b), (None, c), (8, ""), (9, None)} and left.count() == 5


def test_no_documents_have_no_duplicates(spark):
    assert near_duplicates.near_duplicates(_docs(spark, [])).count() == 0


def test_mix_meets_its_targets_and_repeats_itself(spark):
    docs = _docs(spark, _corpus(n=600) + [None, ""], sources=("a", "a", "a", "b", None))
    rows = mixing.mix_documents(docs).select("document.doc_id", F.coalesce("document.source", F.lit("?")).alias("source"), "mix.*").toPandas()
    by = rows.groupby("source").agg(size=("size", "sum"), of=("source_size", "max"), target=("target", "max"), taken=("taken", "sum"))
    assert (by["size"] == by["of"]).all() and ((by["taken"] - by["target"]).abs() <= 120).all()
    assert by["target"].sum() == pytest.approx(1.5 * by["size"].sum()) and (rows["taken"] <= 2 * rows["size"]).all()
    again = mixing.mix_documents(docs.repartition(5)).select("document.doc_id", "mix.taken").toPandas()
    assert dict(zip(rows["doc_id"], rows["taken"])) == dict(zip(again["doc_id"], again["taken"]))
    assert mixing.repeat_documents(docs).count() == rows["passes"].sum()


def test_best_fit_takes_the_tightest_open_sequence():
    rng = random.Random(5)
    sizes = sorted((rng.randint(1, 100) for _ in range(500)), reverse=True)
    room, expected = [], []
    for size in sizes:
        fits = [k for k, r in enumerate(room) if r >= size]
        if not fits:
            room.append(100)
            fits = [len(room) - 1]
        k = min(fits, key=lambda k: room[k])
        room[k] -= size
        expected.append(room[k])
    sequence, offset = packing.best_fit(sizes, 100)
    assert [100 - o - s for o, s in zip(offset, sizes)] == expected and len(set(sequence)) == len(room)


def test_packed_pieces_hold_the_tokenizers_ids(spark):
    texts = ODD + _corpus(n=40)
    rows = packing.pack_documents(_docs(spark, texts), keep_ids=True).toPandas()
    tokenizer = Tokenizer.from_file(bpe.default_tokenizer())
    for i, text in enumerate(texts):
        parts = rows[rows["doc_id"] == i].sort_values("piece")
        ids = np.frombuffer(b"".join(parts["ids"]), "<u4").tolist()
        assert ids == tokenizer.encode(text or "", add_special_tokens=False).ids + [0]
        assert (parts["length"].iloc[1:] == 2048).all()
    placed = rows.sort_values(["sequence_id", "offset"])
    sums = placed.groupby("sequence_id")["length"]
    assert (sums.sum() <= 2048).all() and (placed["offset"] == sums.cumsum() - placed["length"]).all()


def test_unigram_counts_follow_the_tokenizer_with_ties():
    rng = random.Random(1)
    pieces = ["a", "b", "ab", "ba", "aba", "bab", "abab", "▁", "▁a", "▁ab"]
    vocabulary = [(p, -float(rng.randint(1, 3))) for p in pieces]
    counter = token_counts.UnigramCounter(vocabulary)
    model = Tokenizer(models.Unigram([*vocabulary, ("<unk>", 0.0)], unk_id=len(vocabulary)))
    for _ in range(3_000):
        word = "▁" + "".join(rng.choice("abxy") for _ in range(rng.randint(0, 12)))
        assert counter.count(word) == len(model.encode(word).ids), word


def test_packing_of_empty_tables_and_null_empty_and_repeated_texts(spark):
    documents = spark.createDataFrame([(1, None), (None, ""), (2, "a b " * 3000), (2, "a b " * 3000)], "doc_id long, text string")
    assert packing.pack_documents(documents.limit(0), keep_ids=True).count() == 0
    rows = packing.pack_documents(documents, keep_ids=True, memory=1).collect()
    long = [(2, 0, 0, 1906), (2, 1, 1906, 2048), (2, 2, 3954, 2048)]
    assert sorted(((r.doc_id or 0, r.piece, r.start, r.length) for r in rows)) == sorted([(0, 0, 0, 1), (1, 0, 0, 1), *long, *long])
    assert all(len(r.ids) == 4 * r.length and zlib.crc32(r.ids) == r.ids_crc32 for r in rows)
    places = sorted((r.sequence_id, r.offset, r.length) for r in rows)
    for (sequence, offset, length), after in zip(places, places[1:]):
        assert after[1] == (offset + length if after[0] == sequence else 0)
    assert len({r.sequence_id for r in rows}) == 6


def test_token_counts_of_odd_texts(spark):
    counts = dict(token_counts.count_tokens(_docs(spark, ODD)).collect())
    assert [counts[i] for i in range(3)] == [0, 0, 0] and counts[6] == 9_000 * token_counts_of("long")


def token_counts_of(word):
    import os

    path = os.path.join(os.environ["TOKENIZER_DIR"], "piece_bpe_32k.model")
    return token_counts.UnigramCounter(token_counts.ranked_vocabulary(path)).count_text(word)


@pytest.mark.parametrize("n", [0, 1, 63, 64, 129, 5_000, 70_001])
def test_id_coder_round_trip(n):
    ids = (np.random.default_rng(n).zipf(1.2, n) % 50_000).astype("<u4")
    assert (id_coder.decode(id_coder.encode(ids, 50_000), n, 50_000) == ids).all()


@pytest.mark.parametrize("batch_bytes, table_parts", [(1 << 24, 1000), (50, 3)])
def test_texts_encoded_together_have_the_tokenizers_ids(monkeypatch, batch_bytes, table_parts):
    monkeypatch.setattr(bpe, "BATCH_BYTES", batch_bytes)
    monkeypatch.setattr(bpe, "TABLE_PARTS", table_parts)
    tokenizer, draw = Tokenizer.from_file(bpe.default_tokenizer()), random.Random(5)
    # Made-up texts: words, marks and every kind of white space in any order.
    bits = ["a", "é", "don't", "12", ",", "中", "😀", "<|endoftext|>", " ", " ", " ", "  ", *bpe.OTHER_SPACES]
    texts = ["left out", None, "", " ", "  ", *("".join(draw.choices(bits, k=draw.randint(1, 9))) for _ in range(3000))]
    encoder = bpe.TextEncoder(bpe.default_tokenizer())
    found = [np.frombuffer(ids, "<u4").tolist() for ids in encoder.encode_all(pa.array(texts).slice(1))]
    assert found == [tokenizer.encode(text or "", add_special_tokens=False).ids for text in texts[1:]]


def test_token_files_give_back_every_document_in_order(spark, tmp_path):
    texts = ODD + _corpus(n=40)
    folder = str(tmp_path / "ids")
    manifest = token_files.write_token_files(_docs(spark, texts).repartition(3), folder)
    rows = sorted(token_files.read_token_files(manifest, folder).collect())
    tokenizer, start = Tokenizer.from_file(bpe.default_tokenizer()), 0
    for row, text in zip(rows, texts, strict=True):
        ids = np.array(tokenizer.encode(text or "", add_special_tokens=False).ids + [2], "<u4")
        assert (row["start"], row["n_tokens"], row["ids_crc32"]) == (start, len(ids), zlib.crc32(ids.tobytes()))
        start += len(ids)


def test_a_damaged_block_is_noticed():
    data = token_files.MAGIC + token_files.pack_block([1], [np.arange(300, dtype="<u4").tobytes()])
    assert [b[0].to_pylist() for b in token_files.read_blocks(io.BytesIO(data))] == [[1]]
    with pytest.raises(ValueError):
        list(token_files.read_blocks(io.BytesIO(data[:-1] + bytes([data[-1] ^ 1]))))


def test_trie_probabilities_add_up_to_one():
    words = [b"the", b"then", b"this", b"a"]
    grams, lengths = ppm._positions(words * 5)
    levels = []
    for k in range(ppm.ORDER + 1):
        gram, count = np.unique(grams & ((1 << 8 * (k + 1)) - 1), return_counts=True)
        total = np.array([count[gram >> 8 == c].sum() for c in gram >> 8])
        levels.append({"gram": gram, "count": count, "total": total})
    trie = ppm.Trie(levels)
    for context in (b"     ", b"   th", b"zzzzz", b"  thi"):
        base = int.from_bytes(context, "big") << 8
        assert (10 ** trie.log10(base + np.arange(256))).sum() == pytest.approx(1.0)


def test_language_model_prefers_texts_like_its_training(spark):
    texts = _corpus(n=200) + ["zqxv wvzq xxzz " * 10, None]
    scored = ppm.score_documents(_docs(spark, texts), F.col("doc_id") % 5 == 0).toPandas().set_index("doc_id").sort_index()
    per_token = scored["score"] / scored["n_tokens"]
    assert per_token[200] < per_token.loc[:199].min() and scored["n_tokens"][201] == 1 and len(scored) == len(texts)


def test_language_model_keeps_rare_sequences_and_word_order(spark, monkeypatch):
    monkeypatch.setattr(ppm, "HELD", 30)  # so that most sequences reach their documents through the join
    texts = ["north wind over cold water"] * 40 + ["quartz vexing"] + ["common filler text here"] * 3_000
    held = ["north wind over cold water", "water over north cold wind", "quartz vexing", "qvartz uexing"]
    docs = _docs(spark, texts + held)
    scores = {r["doc_id"] - len(texts): r["score"] for r in ppm.score_documents(docs, F.col("doc_id") >= len(texts)).collect()}
    assert scores[0] > scores[1] + 1 and scores[2] > scores[3] + 5

    grams, _ = ppm._positions([b" ".join(ppm._tokens(t)) for t in texts])
    gram, count = np.unique(grams, return_counts=True)
    trie = ppm.Trie(ppm._levels(gram, count, range(ppm.ORDER + 1)))
    for i, text in enumerate(held):
        assert scores[i] == pytest.approx(trie.log10(ppm._positions([b" ".join(ppm._tokens(text))])[0]).sum())


def test_classifier_separates_held_out_documents(spark):
    texts = [t if i % 2 else t.upper().replace(" ", " ## ") for i, t in enumerate(_corpus(n=400))] + [None, ""]
    labels = spark.createDataFrame([(i, i % 2) for i in range(400)], "doc_id long, quality int")
    scores = dict(quality_classifier.score_quality(_docs(spark, texts), labels, F.col("doc_id") % 4 < 2).collect())
    held = [i for i in range(400) if i % 4 < 2]
    assert np.mean([(scores[i] >= 0.5) == i % 2 for i in held]) > 0.95
    assert len(scores) == 402 and all(0 <= s <= 1 for s in scores.values())


def test_pipeline_packs_what_its_stages_keep(spark, tmp_path):
    import corpus_pipeline

    docs = _corpus(n=80)
    _docs(spark, docs + docs[:10] + ODD).write.parquet(str(tmp_path / "documents.parquet"))
    labels = spark.createDataFrame([(i, 1, 0) for i in range(40)], "doc_id long, quality int, toxic int")
    labels.write.parquet(str(tmp_path / "labels.parquet"))
    packed = corpus_pipeline.run(spark, str(tmp_path)).toPandas()
    assert set(packed["doc_id"]) <= set(range(80)) and len(set(packed["doc_id"])) > 30
