import random

import pytest
from tokenizers import Tokenizer

from linkrank.llm import bpe
from linkrank.llm.bpe import WordBpe, decode, default_vocabulary, encode, load_spec

ODD = [
    "", "  ", "\n", "<|endoftext|>a b<|startoftext|>", "don't 'S 123 ΑΣ Σ İI ß ﬁ é", "a" * 500, "ab" * 3000, "日本語テキスト 😀😀",
    "x\x1cy\x1dz \x1e\x1f", "\x85a b᠎c d", "\x00\x01", "abc<|endoftext|", "Å", " <|ENDOFTEXT|>", "The The the",
]  # made up to be awkward


@pytest.fixture(scope="module")
def texts():
    rng = random.Random(1)
    letters = "abcdefghij éüßñ' ,.!?-\n\t012 ETAOIN  "
    return ODD + ["".join(rng.choice(letters) for _ in range(rng.choice([3, 50, 2000]))) for _ in range(60)]


def test_tokens_equal_those_of_the_tokenizers_library(texts):
    library, codec = Tokenizer.from_file(default_vocabulary()), WordBpe(load_spec(default_vocabulary()))
    for text, ids in zip(texts, codec.encode(texts), strict=True):
        assert ids.tolist() == library.encode(text, add_special_tokens=False).ids, text[:50]
        assert codec.decode(ids) == library.decode(ids.tolist(), skip_special_tokens=False)


def test_columns_survive_encoding_and_decoding(spark, texts):
    rows = [*enumerate(texts), (0, None), (None, "the"), (None, "the")]
    docs = spark.createDataFrame([(i, t, "kept") for i, t in rows], "doc_id long, text string, decoded string").repartition(3)
    encoded = encode(docs, default_vocabulary())
    assert encoded.columns == ["doc_id", "text", "decoded", "token_ids"]
    found = decode(encoded, default_vocabulary(), text="again").collect()
    assert len(found) == len(rows) and all(r.decoded == "kept" for r in found)
    library = Tokenizer.from_file(default_vocabulary())
    for r in found:
        ids = library.encode(r.text or "", add_special_tokens=False).ids
        assert (r.token_ids, r.again) == (ids, library.decode(ids, skip_special_tokens=False))
    assert encode(docs.limit(0), default_vocabulary()).collect() == []


def test_few_texts_are_in_pieces_at_a_time(texts, monkeypatch):
    codec, sizes = WordBpe(load_spec(default_vocabulary())), []
    want = [ids.tolist() for ids in codec.encode(texts)]
    monkeypatch.setattr(bpe, "PART_CHARACTERS", 3000)
    learn = codec._learn
    monkeypatch.setattr(codec, "_learn", lambda pieces: (sizes.append(sum(map(len, pieces))), learn(pieces)))
    assert [ids.tolist() for ids in codec.encode(texts)] == want
    assert len(sizes) > 10 and max(sizes) < 3000 + max(len(t) for t in texts)
