import os
import random
from itertools import pairwise

import pyarrow as pa
import pytest
from tokenizers import Tokenizer

from frostdock.llm.tokens import TextEncoder
from tests.llm.corpus import generate_text

EDGE_CASE_FRAGMENTS = [
    *" \t\n\r\x0b\x0c\x1c\x85\xa0\u2003\x00",
    *"It 's 'LL don't 0 42 3.5 ... İ ΟΔΟΣ ß e \u0301 J \u030c 漢字 한 🙂 ﬁ <|endoftext|> <| |>".split(),
]


@pytest.mark.parametrize("vocabulary", ["word_bpe_49k.json", "byte_bpe_50k.json"])
@pytest.mark.parametrize("cache_bytes", [2000, 1 << 20])
def test_token_ids_match_reference_tokenizer(vocabulary, cache_bytes):
    path = os.path.join(os.environ["TOKENIZER_DIR"], vocabulary)
    encoder = TextEncoder(path, 2, cache_bytes)
    tokenizer = Tokenizer.from_file(path)
    rng = random.Random(1)
    for batch_index in range(4):
        texts = [
            "".join(rng.choices(EDGE_CASE_FRAGMENTS, k=rng.randrange(30)))
            for _ in range(200)
        ]
        texts += [None, "", " ", generate_text(batch_index, 600), "x" * 3000]
        ids, offsets = encoder.encode(pa.array(texts))
        assert [ids[start:end].tolist() for start, end in pairwise(offsets)] == [
            [*tokenizer.encode(text or "", add_special_tokens=False).ids, 2]
            for text in texts
        ]


def test_null_and_empty_texts_encode_to_eos_only(encoder):
    ids, offsets = encoder.encode(pa.array([None, ""], pa.string()))
    assert (ids.tolist(), offsets.tolist()) == ([2, 2], [0, 1, 2])
