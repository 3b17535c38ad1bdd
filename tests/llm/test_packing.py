import os
from collections import Counter
from concurrent.futures import ProcessPoolExecutor
from itertools import product
from multiprocessing import get_context
from pathlib import Path

import numpy as np
import pyarrow as pa
import pytest
from hypothesis import given, settings
from hypothesis import strategies as st
from tokenizers import Tokenizer

from furrow.llm.packing import decompose, pack_documents
from furrow.llm.queries import TOKENIZER_FILE
from furrow.llm.tokens import Encoder
from tests.llm.support import TEXT_SCHEMA, generate_text, table
from tests.support import collect_tuples

TEXT_FRAGMENTS = [
    *" \n\t\r\x00\x1c\x7f\x85\xa0\u2003\u3000a1.'é«中\U0001f33d",
    "  ",
    " the",
    "'s",
    "<|endoftext|>",
]


def get_tokenizer_path(filename=TOKENIZER_FILE):
    return os.path.join(os.environ["TOKENIZER_DIR"], filename)


def load_reference_tokenizer(filename=TOKENIZER_FILE):
    tokenizer = Tokenizer.from_file(get_tokenizer_path(filename))
    tokenizer.encode_special_tokens = True
    return lambda text: tokenizer.encode(text or "", add_special_tokens=False).ids


@pytest.mark.parametrize("name", [TOKENIZER_FILE, "word_bpe_49k.json"])
def test_word_lookup_encoding_matches_reference_tokenizer(name):
    encoder = Encoder(Path(get_tokenizer_path(name)).read_text(encoding="utf-8"))
    tokenize = load_reference_tokenizer(name)

    @settings(max_examples=400, deadline=None)
    @given(
        st.lists(
            st.lists(st.sampled_from(TEXT_FRAGMENTS), max_size=25).map("".join),
            max_size=4,
        )
    )
    def assert_matches_reference(texts):
        ids, offsets = encoder.encode(pa.array(texts, pa.string()))
        assert [
            ids[start:end].tolist() for start, end in zip(offsets, offsets[1:])
        ] == list(map(tokenize, texts))

    assert_matches_reference()


def peak_megabytes_after_each_encoder(count):
    """Encode 160,000 distinct synthetic words with ``count`` new encoders and return peak RSS (MiB) after each."""
    words = list(map("".join, product("abcdefghijklmnopqrst", repeat=4)))
    texts = pa.array(
        " ".join(words[start : start + 500]) for start in range(0, len(words), 500)
    )
    peak_rss_mb = []
    for _ in range(count):
        Encoder(Path(get_tokenizer_path()).read_text(encoding="utf-8")).encode(texts)
        peak_rss_mb.append(
            int(Path("/proc/self/status").read_text().partition("VmHWM:")[2].split()[0])
            / 1024
        )
    return peak_rss_mb


def test_repeated_encoder_creation_does_not_leak_worker_memory():
    with ProcessPoolExecutor(1, get_context("spawn")) as pool:
        peak_rss_mb = pool.submit(peak_megabytes_after_each_encoder, 9).result()
    assert peak_rss_mb[-1] - peak_rss_mb[2] < 25


def test_decompose_splits_lengths_into_powers_of_two():
    chunks = list(zip(*decompose(np.array([4648, 1, 2048]), 2048)))
    assert chunks[:5] == [
        (0, 0, 2048),
        (0, 2048, 2048),
        (0, 4096, 512),
        (0, 4608, 32),
        (0, 4640, 8),
    ]
    assert chunks[5:] == [(1, 0, 1), (2, 0, 2048)]


@pytest.mark.usefixtures("spread_out")
def test_packed_sequences_reconstruct_documents_and_fill_batches(spark):
    rows = [(n, generate_text(n, n * 3)) for n in range(40)] + [
        (40, None),
        (None, "no id"),
        (41, generate_text(41, 30_000)),
    ]
    packed_df = pack_documents(
        table(spark, rows + rows[5:6], TEXT_SCHEMA).repartition(3),
        get_tokenizer_path(),
        1,
        64,
        256,
    )
    sequences = packed_df.orderBy("sequence_id").collect()
    tokenize = load_reference_tokenizer()

    for doc_id, text in rows:
        sequence_counts = Counter(
            (seq.start, bytes(seq.ids), seq.doc_tokens)
            for seq in sequences
            if seq.doc_id == doc_id
        )
        expected = [*tokenize(text), 1]
        assert (
            np.frombuffer(
                b"".join(ids for _, ids, _ in sorted(sequence_counts)), "<u4"
            ).tolist()
            == expected
        )
        assert {(total, count) for (*_, total), count in sequence_counts.items()} == {
            (len(expected), 2 if doc_id == 5 else 1)
        }
    assert [seq.sequence_id for seq in sequences] == list(range(len(sequences)))
    assert [len(seq.ids) // 4 for seq in sequences] == sorted(
        (seq.length for seq in sequences), reverse=True
    )
    for length in (1, 2, 4, 8, 16, 32, 64):
        batch_numbers = [seq.batch_no for seq in sequences if seq.length == length]
        assert batch_numbers == [
            index * length // 256 for index in range(len(batch_numbers))
        ]


def test_handles_empty_input_and_rejects_invalid_max_length(spark):
    assert (
        collect_tuples(
            pack_documents(table(spark, [], TEXT_SCHEMA), get_tokenizer_path(), 1)
        )
        == []
    )
    with pytest.raises(ValueError, match="powers of two"):
        pack_documents(
            table(spark, [], TEXT_SCHEMA), get_tokenizer_path(), 1, max_length=1000
        )
