"""Fast token ids against the tokenizers library."""

import os
import random

from hromada.llm.tokens import LONG_TEXT, Encoder, tokenizer_folder


def test_same_ids_as_the_tokenizer_file():
    from tokenizers import Tokenizer

    reference = Tokenizer.from_file(os.path.join(tokenizer_folder(), "byte_bpe_50k.json"))
    reference.encode_special_tokens = True
    rng = random.Random(4)
    bits = ["the", " ", "  ", "\n", "\t", "I'll", "'S", "é", "ß", "漢字", "\U0001f600", "12", "½", "_", "!?", " ",
            "<|endoftext|>", "\x00", "ther", "́", "\r\n", " "]
    texts = ["", " ", " " * 100_000, "a" * 50_000, "!" * 50_000, "word " * 50_000]
    texts += ["".join(rng.choices(bits, k=rng.randint(1, 60))) for _ in range(2000)]
    encoder = Encoder(tokenizer_folder())
    for text in texts:
        assert encoder.encode(text).tolist() == reference.encode(text, add_special_tokens=False).ids, text[:80]
    assert len(encoder.encode(None)) == 0


def test_texts_of_any_length_are_encoded():
    encoder = Encoder(tokenizer_folder())
    assert len(encoder.encode(" " * 2_000_000)) == 2_000_000
    text = "two words " * 60_000
    half = encoder.encode(text[:-10 * 30_000]).tolist()
    assert len(text) > LONG_TEXT and encoder.encode(text).tolist()[:len(half) - 1] == half[:-1]
