"""Token stores and packing, against the tokenizers library itself."""

import random
import zlib

import numpy as np
import pytest
from tokenizers import Tokenizer

from carepath.llm import packing, token_store
from carepath.llm.tokens import Encoder, encoder

TEXTS = [None, "", " ", "one two two, three.", "a  b\t c\n\n d ", "él niño it's 12 34!", "x" * 5000, "same words " * 900,
         "<|endoftext|> is text", "one two two, three.", "trailing  "]


def ids_of(path, text):
    tokenizer = Tokenizer.from_file(path)
    return np.array([*tokenizer.encode(text or "", add_special_tokens=False).ids, 2], "<u4")


@pytest.fixture(scope="module")
def docs(spark):
    rows = [(None if i == 3 else i // 2, t, "extra") for i, t in enumerate(TEXTS)]
    return spark.createDataFrame(rows, "doc_id long, text string, part string")


def test_words_give_the_ids_of_the_whole_text(word_tokenizer, byte_tokenizer):
    for path in (word_tokenizer, byte_tokenizer):
        for text in [*TEXTS, "a <|endoftext|> b", "a  <|endoftext|>  b<|startoftext|>c\n <|endoftext|><|endoftext|> "]:
            assert encoder(path).encode(text) == ids_of(path, text)[:-1].tobytes()


def test_case_and_line_ends_make_no_new_words(word_tokenizer):
    words = Encoder(word_tokenizer)
    assert words.encode("one two\nTWO One\ntwo") == ids_of(word_tokenizer, "one two two one two")[:-1].tobytes()
    assert set(words) == {"one", "two"}


def test_texts_together_give_the_ids_of_each(word_tokenizer, byte_tokenizer):
    texts = [*TEXTS, "a <|endoftext|> b", "end***, END!?\nend's (end)"]
    for path in (word_tokenizer, byte_tokenizer):
        each = [ids_of(path, text)[:-1].tobytes() for text in texts]
        assert list(Encoder(path).encode_all(texts)) == each
        assert [list(Encoder(path).encode_all([text])) for text in texts[:5]] == [[ids] for ids in each[:5]]
    assert list(encoder(word_tokenizer).encode_all([])) == []


def test_a_word_of_several_texts_is_looked_up_once(word_tokenizer):
    class Counting(Encoder):
        met = []

        def _word(self, word):
            self.met.append(word)
            return super()._word(word)

    long = "ab" * 30  # too long to be remembered
    list(Counting(word_tokenizer).encode_all([f"{long} one", f"two {long}", long.upper()]))
    assert sorted(Counting.met) == [long, "one", "two"]


def test_line_breaks_part_words_that_are_looked_up_once(byte_tokenizer):
    class Counting(Encoder):
        met = []

        def _word(self, word):
            self.met.append(word)
            return super()._word(word)

    long = "ab" * 30  # too long to be remembered
    texts = [f"{long} one\n{long}", f"{long}\none {long}\n\n{long}"]
    assert list(Counting(byte_tokenizer).encode_all(texts)) == [ids_of(byte_tokenizer, text)[:-1].tobytes() for text in texts]
    assert sorted(Counting.met) == ["\n", f"\n{long}", "\none", long, "one"]


def test_runs_of_white_space_give_the_ids_of_the_library(word_tokenizer, byte_tokenizer):
    draw = random.Random(7)
    signs = [*" \n\t\r\x1c\x85\xa0\u2003", *"  \n\na.'", "\n\n", "   ", "<|endoftext|>"]
    texts = ["".join(draw.choices(signs, k=draw.randrange(12))) for _ in range(5000)]
    for path in (word_tokenizer, byte_tokenizer):
        ids = [np.array(own.ids, "<u4").tobytes() for own in Tokenizer.from_file(path).encode_batch(texts, add_special_tokens=False)]
        for text, each, together, wanted in zip(texts, map(encoder(path).encode, texts), encoder(path).encode_all(texts), ids, strict=True):
            assert each == together == wanted, repr(text)


def test_names_of_special_tokens_give_their_ids(byte_tokenizer):
    assert np.frombuffer(encoder(byte_tokenizer).encode("a <|endoftext|> b"), "<u4").tolist() == [64, 220, 50256, 275]


def test_grammar_gives_back_every_stretch():
    random = np.random.default_rng(1)
    phrases = random.integers(0, 1000, (50, 10))
    ids = phrases[random.integers(0, 50, 2000)].ravel().astype(np.uint32)
    first, rules, symbols = token_store.compress(ids)
    assert len(symbols) < len(ids) / 2 and len(rules)
    assert (token_store.expand(first, rules, symbols) == ids).all()
    shard = token_store.Shard(token_store._shard(0, 0, [(1, ids.tobytes())]))
    for start, stop in ((0, 1), (777, 5000), (19_999, 20_000), (0, 20_000)):
        assert (shard.ids(start, stop) == ids[start:stop]).all()


def test_grammar_of_few_and_of_large_ids():
    random = np.random.default_rng(2)
    for ids in ([], [7], [0] * 11, [0] * 13, [5] * 10_001, [1, 2, 1] * 500, random.integers(0, 2, 5000), random.integers(65_500, 65_600, 50_000)):
        ids = np.array(ids, np.uint32)
        first, rules, symbols = token_store.compress(ids)
        assert (token_store.expand(first, rules, symbols) == ids).all()
        assert len(rules) == 0 or len(symbols) < len(ids)


def test_store_round_trip(docs, word_tokenizer, tmp_path):
    store = token_store.write_store(docs, str(tmp_path / "store"), word_tokenizer, 2)
    rows = sorted(token_store.read_documents(store).collect(), key=lambda r: r["start"])
    assert [r["doc_id"] for r in rows] == [None, 0, 0, 1, 2, 2, 3, 3, 4, 4, 5]
    assert [r["start"] for r in rows] == np.cumsum([0] + [r["n_tokens"] for r in rows])[:-1].tolist()
    assert sorted(r["ids_crc32"] for r in rows) == sorted(zlib.crc32(ids_of(word_tokenizer, t)) for t in TEXTS)


def test_empty_tables(docs, word_tokenizer, tmp_path):
    store = token_store.write_store(docs.limit(0), str(tmp_path / "none"), word_tokenizer, 2)
    assert token_store.read_documents(store).count() == 0
    assert packing.pack_documents(docs.limit(0), word_tokenizer, 2).count() == 0


def test_packed_sequences_hold_every_id_once(docs, byte_tokenizer):
    pieces = packing.pack_documents(docs, byte_tokenizer, 2, capacity=64, keep_ids=True)
    sequences = packing.packed_sequences(pieces).collect()
    assert all(len(s["ids"]) == 4 * sum(p["length"] for p in s["pieces"]) <= 256 for s in sequences)
    for s in sequences:
        assert [p["offset"] for p in s["pieces"]] == np.cumsum([0] + [p["length"] for p in s["pieces"]])[:-1].tolist()
    total = sum(len(ids_of(byte_tokenizer, t)) for t in TEXTS)
    assert sum(len(s["ids"]) // 4 for s in sequences) == total
    assert len(sequences) <= -(-total // 64) + 1


def test_two_pieces_replace_the_shortest():
    # Greedy: 6 and 3 leave one place of ten; 2 and 2 fill the place of the 3 and the gap.
    plan = packing.plan_sequences({6: 1, 3: 1, 2: 2}, 10)
    first = sorted(length for length, _, sequence, _ in plan.tolist() if sequence == 0)
    assert first == [2, 2, 6]


def test_random_texts_give_the_ids_of_the_library(word_tokenizer, byte_tokenizer):
    draw = random.Random(6)
    signs = [*"aAbBzZ019 .,'’!?-_<|>/\n\t\"éÉßñÿµªº²¼×÷İıŁŞΣς中あ \u0085­́​\U0001f600", " the", " THAT", "it's", "We'LL", "'S ", "  "]
    for path in (word_tokenizer, byte_tokenizer):
        library = Tokenizer.from_file(path)
        for _ in range(3000):
            text = "".join(draw.choices(signs, k=draw.randrange(1, 30)))
            ids = library.encode(text, add_special_tokens=False).ids
            assert np.frombuffer(encoder(path).encode(text), "<u4").tolist() == ids, repr(text)
