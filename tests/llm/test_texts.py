"""Sanitising, scoring and encoding, on texts and personal data made up for these tests."""

import os
import random
import zlib

import numpy as np
from sentencepiece import SentencePieceProcessor
from tokenizers import Tokenizer

from strata.llm import decontamination, lm_scoring, personal_data, quality, sentencepiece_codec, token_store, toxicity
from strata.llm.subwords import byte_bpe, byte_bpe_words

ODD = ["", " ", "a  b", "  a", "a\n b\n\nc", "x▁y ▁", "日本語 テキスト", "é🙂 ok ! !!", "a \nb", "a\n \nb ", "it's 's", "ab" * 300]


def tokenizer(name):
    return os.path.join(os.environ["TOKENIZER_DIR"], name)


def test_personal_data_spans(spark):
    text = "é a.b@c.de, 10.0.0.256 10.0.0.25 +44 (20) 7946-0958, 4111 1111 1111 1111; 4111 1111 1111 1112"
    docs = spark.createDataFrame([(1, text), (2, None), (3, "9" * 50_000)], "doc_id long, text string")
    found = personal_data.personal_data(docs)
    spans = {r.doc_id: [(s.kind, s.value) for s in r.spans] for r in found.collect()}
    assert [k for k, _ in spans[1]] == ["email", "ip", "phone", "card"]
    assert all(text.find(v) >= 0 for _, v in spans[1]) and spans[2] == spans[3] == []
    cut = docs.join(found, "doc_id").where("doc_id = 1").select(personal_data.remove_spans(docs.text, found.spans)).first()[0]
    assert "@" not in cut and "[email]" in cut


def test_words_that_disclose_an_entity_are_found(spark):
    rows = [(i, f"call Zebediah number {i} at zeb@example.org now {'x' * i}") for i in range(5)]
    rows += [(10 + i, f"call a number now and then {i}") for i in range(40)]
    found = personal_data.personal_data(spark.createDataFrame(rows, "doc_id long, text string")).where("doc_id = 2").first()
    assert "Zebediah" in [s.value for s in found.spans if s.kind == "term"]


def test_disclosing_words_are_marked_far_from_the_entity_and_without_it(spark):
    # a made-up person and address
    rows = [(i, f"Zebediah {'lorem ' * 30} {i} write to zeb@example.org") for i in range(8)]
    rows += [(8, "Ask zebediah about it"), *((10 + i, f"lorem write {i}") for i in range(90))]
    found = personal_data.personal_data(spark.createDataFrame(rows, "doc_id long, text string")).collect()
    terms = {r.doc_id: [s.value for s in r.spans if s.kind == "term"] for r in found}
    assert all(terms[i] == ["Zebediah"] for i in range(8)) and terms[8] == ["zebediah"] and not any(terms[i] for i in range(10, 100))


def test_disclosing_names_are_marked_in_any_script(spark):
    # made-up people and addresses
    names = ["Élodie", "MÜLLER", "Николай"]
    rows = [(10 * k + i, f"call {name} number {i} at p{k}@example.org now") for k, name in enumerate(names) for i in range(5)]
    rows += [(100 + i, f"call a number now and then {i}") for i in range(60)]
    found = personal_data.personal_data(spark.createDataFrame(rows, "doc_id long, text string")).where("doc_id < 100").collect()
    assert all([s.value for s in r.spans if s.kind == "term"] == [names[r.doc_id // 10]] for r in found)


def labelled(bad, count=600):
    dice = random.Random(4)
    texts, labels = [], []
    for i in range(count):
        words = [f"word{dice.randrange(300)}" for _ in range(40)]
        if i % 3 == 0:
            words[dice.randrange(39)] = bad
        texts.append(" ".join(words[:20]) + ". " + " ".join(words[20:]) + ".")
        labels.append(int(i % 3 == 0))
    return texts, np.array(labels)


def test_toxicity_finds_held_out_documents_and_sentences(spark):
    texts, labels = labelled("vile")
    model = toxicity.fit(texts[:400], labels[:400])
    docs = spark.createDataFrame([*enumerate(texts[400:]), (900, None)], "doc_id long, text string")
    found = {r.doc_id: r for r in toxicity.score(docs, model).collect()}
    assert np.mean([(found[i].score >= 0.7) == labels[400 + i] for i in range(200)]) > 0.97
    assert found[900].score == 0 and found[900].worst_start is None
    hit = next(i for i in range(200) if labels[400 + i])
    assert b"vile" in texts[400 + hit].encode()[found[hit].worst_start : found[hit].worst_end]


def test_quality_separates_held_out_documents(spark):
    texts, labels = labelled("word1")
    texts = [t if good else t.upper().replace(" ", "!! ") for t, good in zip(texts, labels, strict=True)]
    model = quality.fit(texts[:400], labels[:400], buckets=1 << 14)
    docs = spark.createDataFrame([*enumerate(texts[400:]), (900, None)], "doc_id long, text string")
    found = {r.doc_id: r.score for r in quality.score(docs, model).collect()}
    assert np.mean([(found[i] >= 0.5) == labels[400 + i] for i in range(200)]) > 0.97 and 0 <= found[900] <= 1


def test_sentencepiece_restores_every_text(spark):
    docs = spark.createDataFrame([*enumerate(ODD), (99, None)], "doc_id long, text string")
    rows = sentencepiece_codec.encode_documents(docs, tokenizer("piece_bpe_32k.model")).collect()
    assert len(rows) == len(ODD) + 1 and all(r.restored and len(r.ids) == r.n_pieces for r in rows)


def test_words_are_encoded_like_whole_texts():
    path = tokenizer("byte_bpe_50k.json")
    whole = Tokenizer.from_file(path)
    for text in ODD:
        assert byte_bpe(path).ids([byte_bpe_words(text)])[0].tolist() == whole.encode(text, add_special_tokens=False).ids


def test_token_shards_round_trip(spark, scratch):
    texts = [*enumerate(ODD * 20), (1000, None)]
    token_store.write_tokens(spark.createDataFrame(texts, "doc_id long, text string"), scratch + "/shards", tokenizer("byte_bpe_50k.json"))
    rows = token_store.read_tokens(spark.read.parquet(scratch + "/shards")).orderBy("doc_id").collect()
    whole, start = Tokenizer.from_file(tokenizer("byte_bpe_50k.json")), 0
    for (_, text), row in zip(texts, rows, strict=True):
        ids = np.array([*whole.encode(text or "", add_special_tokens=False).ids, 0], "<u4")
        assert (row.start, row.n_tokens, row.ids_crc32) == (start, len(ids), zlib.crc32(ids.tobytes()))
        start += len(ids)


def test_copies_of_a_long_text_become_few_symbols():
    text = np.random.default_rng(7).integers(1, 50_000, 500)
    ids = np.concatenate([np.append(text, 0)] * 40 + [np.full(1000, 9)])
    grammar = token_store.Grammar.of(ids, 65_536, 0)
    assert len(grammar.symbols) < 40 * 4 + 20 and (grammar.expand(grammar.symbols) == ids).all()


def test_pairs_found_to_be_rare_are_not_counted_again(monkeypatch):
    ids = np.random.default_rng(8).integers(1, 50_000, 200_000)
    sorted_ids, unique = [], np.unique
    monkeypatch.setattr(np, "unique", lambda x, **options: sorted_ids.append(len(x)) or unique(x, **options))
    grammar = token_store.Grammar.of(ids, 65_536, 0)
    assert (grammar.expand(grammar.symbols) == ids).all() and sum(sorted_ids) < len(ids) // 4


def test_letters_and_what_follows_them_are_encoded_like_whole_texts():
    path = tokenizer("byte_bpe_50k.json")
    whole = Tokenizer.from_file(path)
    for text in ("It's don't we'll", "über, Straße.\nNeu", "naïve<|endoftext|>x", "да\u0301 нет, ԯԱ", "a1b2 ªº x\u0301y", "ab\u4e2dc d\x85e", " lead", "x  y \t z "):
        assert byte_bpe(path).ids([byte_bpe_words(text)])[0].tolist() == whole.encode(text, add_special_tokens=False).ids


def test_benchmark_passages_and_paraphrases_are_found(spark):
    dice = random.Random(1)
    word = lambda: f"t{dice.randrange(5000)}"
    passages = [[word() for _ in range(30)] for _ in range(8)]
    docs = [(i, " ".join(word() for _ in range(200))) for i in range(60)]
    docs += [(100 + i, " ".join([word() for _ in range(40)] + p + [word() for _ in range(25)])) for i, p in enumerate(passages)]
    docs += [(200, " ".join(w for k, w in enumerate(passages[0]) if k % 6)), (201, None), (202, "")]
    items = spark.createDataFrame([*enumerate(" ".join(p) for p in passages), (98, "\u00a0"), (99, None)], "item_id long, text string")
    found = decontamination.contaminated(spark.createDataFrame(docs, "doc_id long, text string"), items).collect()
    assert {(r.doc_id, r.item_id) for r in found} == {*((100 + i, i) for i in range(8)), (200, 0)}


def test_long_benchmark_passages_are_found(spark):
    dice = random.Random(2)
    text = lambda size: " ".join(f"t{dice.randrange(20000)}" for _ in range(size))
    passages = [text(size) for size in (120, 150, 300, 700)]
    docs = [(i, text(400)) for i in range(60)] + [(100 + i, f"{text(37)} {p} {text(50)}") for i, p in enumerate(passages)]
    items = spark.createDataFrame([*enumerate(passages)], "item_id long, text string")
    found = decontamination.contaminated(spark.createDataFrame(docs, "doc_id long, text string"), items).collect()
    assert {(r.doc_id, r.item_id) for r in found} == {(100 + i, i) for i in range(4)}


def test_language_model_counts(spark):
    docs = spark.createDataFrame([(1, "a b a"), (2, "A c"), (3, None), (4, "b d d")], "doc_id long, text string")
    rows = lm_scoring.score(docs, tokenizer("byte_bpe_50k.json"), docs.doc_id != 4).collect()
    counts, total = {"a": 3, "b": 1, "c": 1, "": 3}, 8
    for row, words in zip(sorted(rows, key=lambda r: r.doc_id), (["a", "b", "a"], ["a", "c"], [], ["b", "d", "d"]), strict=True):
        seen = [counts.get(w, 0) for w in [*words, ""]]
        expected = sum(np.log10((c + 0.5) / (total + 0.5 * 5)) for c in seen)
        assert (row.n_tokens, row.n_known, row.train_tokens) == (len(seen), sum(c > 0 for c in seen), total)
        assert abs(row.base_score - expected) < 1e-9 and row.score < 0


def test_language_model_learns_words_that_few_texts_hold(spark):
    path = tokenizer("byte_bpe_50k.json")
    words = sorted(w[1:] for w in Tokenizer.from_file(path).get_vocab() if w[0] == "Ġ" and w[1:].isascii() and w[1:].isalpha() and len(w) > 5)[:8000]
    texts = [f"{('left', 'right')[i % 2]} {w}" for i, w in enumerate(words)] * 2
    swapped = [f"{('right', 'left')[i % 2]} {w}" for i, w in enumerate(words)]
    docs = spark.createDataFrame([*enumerate(texts + swapped)], "doc_id long, text string")
    found = {r.doc_id: r.score for r in lm_scoring.score(docs, path, docs.doc_id < len(texts)).collect()}
    assert np.mean([found[i] > found[len(texts) + i] + 0.3 for i in range(len(words))]) > 0.95


def test_sentencepiece_ids_are_those_of_the_library():
    path = tokenizer("piece_bpe_32k.model")
    codec, library = sentencepiece_codec.codec(path), SentencePieceProcessor(model_file=path)
    pick = random.Random(5)
    pieces = [library.id_to_piece(i).replace(sentencepiece_codec.SPACE, " ") for i in range(300, library.get_piece_size())]
    texts = [t for t in ODD if sentencepiece_codec.SPACE not in t] + ["x" * 500, " " * 999, "ab" * 3000, "=" * 3001, "a①b"]
    texts += ["".join(pick.choices(pieces, k=pick.randint(1, 12))) for _ in range(3000)]
    texts += ["".join(pick.choices(letters, k=pick.randint(1, 300))) for letters in ("aab  b①e\n", "etaoins") for _ in range(300)]
    ids, sizes = codec.encode(texts)
    assert [part.tolist() for part in np.split(ids, np.cumsum(sizes)[:-1])] == library.encode(texts)


def test_sentencepiece_gives_ids_out_before_the_text_ends():
    codec = sentencepiece_codec.codec(tokenizer("piece_bpe_32k.model"))

    class Watched(str):
        """Remembers how far it was read."""
        read = 0

        def __getitem__(self, part):
            self.read = max(self.read, part.stop if isinstance(part, slice) else part)
            return str.__getitem__(self, part)

    text = Watched("undergroundrailwaystation" * 400)
    next(codec.stream(text))
    assert text.read <= 6 * codec.longest


def test_sentencepiece_takes_empty_tables_and_other_columns(spark):
    path = tokenizer("piece_bpe_32k.model")
    docs = spark.createDataFrame([(1, "a b", 5, "z")] * 2, "doc_id long, text string, n_pieces int, id string")
    first, second = sentencepiece_codec.encode_documents(docs, path).collect()
    assert first == second and first.restored and first.n_pieces == 2
    assert sentencepiece_codec.encode_documents(docs.limit(0), path).count() == 0
