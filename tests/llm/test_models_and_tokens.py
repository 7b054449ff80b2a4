"""Token blocks, models and quality rules on small made-up documents."""

import os
import random
import zlib

import numpy as np
import pytest

from fintally.llm import language_id, quality_divergence, storage, toxicity
from fintally.llm.storage import lean
from fintally.llm.token_blocks import BLOCK_IDS, CHECKPOINT_STEPS, LANES, Frequencies, WordEncoder, decode_block, encode_block, read_tokens, write_tokens
from fintally.llm.words import hashed, words_of
from fintally.session import new_run_dir


def test_blocks_round_trip_and_decode_from_checkpoints():
    rng = np.random.default_rng(1)
    for n in (1, LANES, LANES + 1, BLOCK_IDS):
        values = np.minimum(rng.geometric(0.01, n), 40_000).astype(np.uint32)
        table = Frequencies.of(values)
        rank = np.zeros(40_001, np.int32)
        rank[table.ids] = np.arange(len(table.ids))
        size, payload, checkpoints, crc = encode_block(values, table, rank)
        again = Frequencies.load(table.dump(), table.bits)
        slots = np.repeat(np.arange(len(again.ids)), again.freqs.astype(np.int64))
        assert size == n and crc == zlib.crc32(values.tobytes())
        assert (decode_block(n, payload, checkpoints, again, slots) == values).all()
        step = CHECKPOINT_STEPS * LANES
        if n > step:
            assert (decode_block(n, payload, checkpoints, again, slots, only=1) == values[step : 2 * step]).all()
            assert len(payload) < 2 * n


def test_tokens_of_whole_texts_in_order(spark, docs, by_id):
    from tokenizers import Tokenizer

    file = os.path.join(os.environ["TOKENIZER_DIR"], "word_bpe_49k.json")
    extra = "It's <|endoftext|> <|ENDOFTEXT|> ÉCOLE İ ΑΣ. 12.5% é \x85x"
    rows = docs.select("doc_id", "text").unionByName(spark.createDataFrame([(1000, extra), (None, "x y")], "doc_id long, text string"))
    path = new_run_dir(spark, "test_tokens")
    write_tokens(rows, file, path)
    got = {r.doc_id: r for r in read_tokens(spark, path).collect()}
    tokenizer, start = Tokenizer.from_file(file), 0
    for d, text in [(None, "x y"), *sorted(by_id.items()), (1000, extra)]:
        ids = [*tokenizer.encode(text, add_special_tokens=False).ids, 2]
        assert (got[d].start, np.frombuffer(got[d].ids, "<u4").tolist()) == (start, ids)
        start += len(ids)


def test_odd_words_get_the_ids_of_the_tokenizer():
    from tokenizers import Tokenizer

    file = os.path.join(os.environ["TOKENIZER_DIR"], "word_bpe_49k.json")
    tokenizer = Tokenizer.from_file(file)
    with open(file, encoding="utf-8") as f:
        encoder = WordEncoder(f.read())
    # Made up: marks and digits within words, apostrophes, special tokens in both cases, combining marks, rare blanks.
    odd = ["a,b..c'll <b> x's 're", "12ab34 É.È ÀÉ!! A|B ###", "<|startoftext|> <|STARTOFTEXT|> </s>", "ß×÷ÿ µª º ² ½", "x" * 3000 + "." * 40]
    odd += ["日本 語。e\u0301 é", "\x00\x1f\x85\xa0 a b", "İI ǅ", "`~^_[]{}\\@#$%&*()-+=;:\"/?>", "we are, we're. WE,ARE"]
    for _ in range(2):
        for text in odd:
            assert np.frombuffer(encoder.encode(text), "<u4").tolist() == [*tokenizer.encode(text, add_special_tokens=False).ids, 2]
        encoder.age()  # what was used lately is still known


def test_tokens_of_no_documents(spark, no_docs):
    path = new_run_dir(spark, "test_no_tokens")
    write_tokens(no_docs, os.path.join(os.environ["TOKENIZER_DIR"], "word_bpe_49k.json"), path)
    assert read_tokens(spark, path).collect() == []


def test_word_hashes_do_not_depend_on_the_text_around(texts):
    table = {}
    for text, (hashes,) in zip(texts, hashed(texts), strict=True):
        words = words_of(text)
        assert len(words) == len(hashes)
        assert all(table.setdefault(w, h) == h for w, h in zip(words, hashes.tolist(), strict=True))
    assert len(set(table.values())) == len(table)


@pytest.fixture(scope="module")
def labelled():
    """Made-up prose in which 'vilest' and its compounds stand for insults."""
    rng = random.Random(5)
    words = ["".join(rng.choices("abcdefg", k=5)) for _ in range(300)]
    rows = []
    for i in range(600):
        sentences = [" ".join(rng.choices(words, k=8)) for _ in range(6)]
        if i % 3 == 0:
            sentences[rng.randrange(6)] += " vilest" + rng.choice(["", "er", "ly", "x"])
        rows.append((i, ". ".join(sentences), int(i % 3 == 0)))
    return rows


def test_toxicity_on_held_out_documents_and_where_it_is(spark, labelled):
    known = toxicity._Features()
    model = toxicity.fit_noisy_or([toxicity.sentence_features(t, known) for _, t, _ in labelled[:400]], [y for _, _, y in labelled[:400]])
    rows = [*labelled[400:], (1000, None, 0), (1001, "", 0), (1002, "calm " * 5000, 0)]
    docs = spark.createDataFrame(rows, "doc_id long, text string, score int")
    got = {r.doc_id: r for r in toxicity.toxic_scores(docs, model).collect()}
    assert sum(got[d].predicted != y for d, _, y in rows) <= 4
    for d, text, y in rows:
        for span in got[d].spans if y else []:
            assert "vilest" in text[span.start : span.end]
    assert toxicity.without_toxic(docs, model).columns == docs.columns


def test_toxicity_without_labels_rejects_nothing(spark, docs, no_docs):
    model = toxicity.train(docs, spark.createDataFrame([], "doc_id long, toxic int"))
    assert toxicity.without_toxic(docs, model).count() == docs.count()
    assert toxicity.toxic_scores(no_docs, model).count() == 0


def test_language_on_held_out_documents(spark):
    rng = random.Random(6)
    parts = {"xx": ["ka", "lo", "mi"], "yy": ["sch", "ung", "ei"], "zz": ["één", "ij", "oo"]}
    text = lambda lang, n: " ".join("".join(rng.choices(parts[lang], k=3)) for _ in range(n))
    rows = [(i, text(lang, 30), lang) for i in range(300) for lang in [list(parts)[i % 3]]]
    model = language_id.train(spark.createDataFrame(rows, "doc_id long, text string, lang string"))
    new = [(i, text(lang, 20), lang) for i in range(60) for lang in [list(parts)[i % 3]]] + [(90, None, "und"), (91, "12 !", "und"), (92, "", "und")]
    found = spark.createDataFrame(new, "doc_id long, text string, lang string").select("lang", model.predict("text").alias("p")).collect()
    assert all(r.lang == r.p.lang and 0 <= r.p.score <= 1 for r in found)
    assert language_id.train(spark.createDataFrame([], "doc_id long, text string, lang string")).languages == []


def test_every_language_is_learned(spark):
    rows = [(i, f"word{chr(0x4E00 + i % 230)} " * 3, f"l{i % 230}") for i in range(460)]
    model = language_id.train(spark.createDataFrame(rows, "doc_id long, text string, lang string"))
    assert model.languages == sorted({lang for _, _, lang in rows})


def test_quality_counts_and_verdicts(spark, by_id, docs, no_docs):
    got = {r.doc_id: r for r in quality_divergence.quality_report(docs).collect()}
    for d, text in by_id.items():
        words = [w.decode() for w in words_of(text)]
        windows = [tuple(words[i : i + 5]) for i in range(len(words) - 4)]
        repeated = {i + k for i, w in enumerate(windows) if windows.count(w) > 1 for k in range(5)} if len(words) < 5000 else None
        lines = [x for x in text.split("\n") if words_of(x)]
        assert (got[d].n_words, got[d].word_chars, got[d].n_dup_lines) == (len(words), sum(map(len, words)), len(lines) - len(set(lines)))
        if repeated is not None:
            assert got[d].n_repeat_words == len(repeated)
            assert got[d].base_failed == (len(words) < 10 or 100 * len(repeated) > 20 * len(words))
        assert not (got[d].kept and got[d].base_failed)
    junk = spark.createDataFrame([(1, "# $ % & | < > " * 60 + " ".join(f"{i}|{i * 7}" for i in range(300)), "en")], "doc_id long, text string, lang string")
    refs = quality_divergence.references(docs)
    assert not quality_divergence.quality_report(junk, refs).first().kept
    assert quality_divergence.quality_report(no_docs).count() == 0


def test_quality_keeps_clean_documents_of_rare_languages(spark):
    rng = random.Random(8)
    prose = lambda letters, n: " ".join("".join(rng.choices(letters, k=rng.randint(2, 4))) for _ in range(n))
    rows = [(i, prose("abcde", 20), "en") for i in range(2000)]
    rare = [(3000, prose("αβγδε", 700), "el"), (3001, prose("αβγδε", 700), "el"), (3002, prose("бвгде", 100), "ru"), (3003, prose("бвгде", 100), None)]
    junk = [(3004, " ".join(f"{i}|{i * 7}" for i in range(300)), "el")]
    docs = spark.createDataFrame(rows + rare + junk, "doc_id long, text string, lang string")
    refs = quality_divergence.references(docs.filter("doc_id < 3004"))
    assert refs.languages == ["el", "en"]
    got = {r.doc_id: r.kept for r in quality_divergence.quality_report(docs.filter("doc_id >= 3000"), refs).collect()}
    assert got == {3000: True, 3001: True, 3002: True, 3003: True, 3004: False}


@pytest.mark.parametrize("batches", [False, True])
def test_workers_give_back_what_a_batch_took(batches):
    def resident():
        with open("/proc/self/statm") as f:
            return int(f.read().split()[1]) * os.sysconf("SC_PAGE_SIZE") >> 20

    held = []

    def fill(rows):
        pieces = [np.ones(4096) for _ in range(8000)]  # 250 MB in small pieces
        held.append(pieces[-1])  # the last one stays, so that the heap cannot just end earlier
        return rows

    def each(rows):
        for r in rows:
            yield fill(r)

    before = resident()
    assert list(lean(each)([1, 2])) == [1, 2] if batches else lean(fill)(1) == 1
    assert resident() < before + 60


def test_the_driver_gives_back_what_it_gathered(spark, monkeypatch):
    released = []
    monkeypatch.setattr(storage, "release_memory", lambda: released.append(True))
    docs = spark.createDataFrame([(1, "a fool"), (2, "a friend")], "doc_id long, text string")
    toxicity.train(docs, spark.createDataFrame([(1, 1), (2, 0)], "doc_id long, toxic int"), max_rows=5)
    assert len(released) == 1
    storage.key_filter(docs, "doc_id")
    assert len(released) == 2
