import os
import random
import zlib
from collections import Counter, defaultdict
from functools import cache
from itertools import accumulate
from pathlib import Path

import numpy as np
import pyarrow as pa
import pytest
from tokenizers import Tokenizer
from tokenizers.models import BPE
from tokenizers.pre_tokenizers import ByteLevel

from tests.llm.corpus import (
    EDGE_CASE_TEXTS,
    create_documents_df,
    generate_text,
    read_column_by_id,
    with_conflicting_columns,
)
from tests.support import get_executed_plan, rows
from tillhouse.llm import queries, tokenizing
from tillhouse.llm.packing import (
    DEFAULT_TOKENIZER,
    PackingLayout,
    assemble_sequences,
    pack_documents,
)
from tillhouse.sources.folder import read_table


@cache
def definition(name: str = DEFAULT_TOKENIZER) -> str:
    return Path(os.environ["TOKENIZER_DIR"], name).read_text(encoding="utf-8")


def reference_token_ids(texts, name: str = DEFAULT_TOKENIZER) -> list[list[int]]:
    encodings = Tokenizer.from_str(definition(name)).encode_batch(
        [text or "" for text in texts], add_special_tokens=False
    )
    return [encoding.ids for encoding in encodings]


def group_pieces(pieces, key_column: str, offset_column: str) -> dict:
    """Group pieces by `key_column` and assert that each group is contiguous from offset 0."""
    groups = defaultdict(list)
    for piece in sorted(pieces, key=lambda row: row[offset_column]):
        groups[piece[key_column]].append(piece)
    for group in groups.values():
        assert [row[offset_column] for row in group] == [
            0,
            *accumulate(row.length for row in group[:-1]),
        ]
    return groups


@pytest.mark.parametrize("name", [DEFAULT_TOKENIZER, "word_bpe_49k.json"])
def test_encoder_matches_reference_tokenizer(monkeypatch, name):
    monkeypatch.setattr(tokenizing, "MAX_REMEMBERED_WORDS", 300)
    rng = random.Random(0)
    encoder = tokenizing.Encoder(definition(name))
    parts = [
        *"   \n\n\t\r\x1c\x85  　 ",
        *"aé漢😀7.,",
        "'s",
        "'",
        "—",
        "<",
        "<|endoftext|>",
    ]
    for _ in range(4):
        texts = ["".join(rng.choices(parts, k=rng.randrange(12))) for _ in range(2000)]
        assert encoder.encode(
            pa.array(texts)
        ).to_lists().to_pylist() == reference_token_ids(texts, name)


def test_query_packs_every_token_once_with_little_padding(spark, medium_data):
    texts = read_column_by_id(medium_data, "documents")
    pieces = queries.packed_pieces(spark, medium_data).collect()
    pieces_by_doc = group_pieces(pieces, "doc_id", "start")
    assert pieces_by_doc.keys() == texts.keys()
    for doc_id, token_ids in zip(
        texts, reference_token_ids(texts.values()), strict=True
    ):
        tokens = np.array([*token_ids, 0], "<u4")
        assert {piece.doc_tokens for piece in pieces_by_doc[doc_id]} == {
            sum(piece.length for piece in pieces_by_doc[doc_id]),
            len(tokens),
        }
        assert all(
            piece.ids_crc32
            == zlib.crc32(tokens[piece.start : piece.start + piece.length])
            for piece in pieces_by_doc[doc_id]
        )

    sequences = group_pieces(pieces, "sequence_id", "offset").values()
    tier_paddings = [
        (group[0].tier, group[0].tier - sum(piece.length for piece in group))
        for group in sequences
    ]
    assert min(padding for _, padding in tier_paddings) == 0
    assert (
        sum(padding > (4 if tier == 1024 else 0) for tier, padding in tier_paddings)
        <= 1
    )
    assert len({tier for tier, _ in tier_paddings}) > 1
    min_piece_count = sum(
        -(-group[0].doc_tokens // 1024) for group in pieces_by_doc.values()
    )
    assert len(pieces) < 1.2 * min_piece_count


def test_encoder_handles_batches_with_no_uncached_words():
    encoder = tokenizing.Encoder(definition())
    texts = [generate_text(0, 900), " ", "", " a", "b ", "\nc"]
    for batch in ([""], texts, texts[::-1], [""]):
        assert encoder.encode(
            pa.array(batch)
        ).to_lists().to_pylist() == reference_token_ids(batch)


def test_encoder_falls_back_to_whole_texts_when_vocab_is_missing_a_byte():
    tokenizer = Tokenizer(BPE({"a": 0, "b": 1, "Ġ": 2, "Ġa": 3}, [("Ġ", "a")]))
    tokenizer.pre_tokenizer = ByteLevel(add_prefix_space=False)
    texts = ["a axxb b ab", "b ab b"]
    actual = tokenizing.Encoder(tokenizer.to_str()).encode(pa.array(texts))
    assert actual.to_lists().to_pylist() == [
        encoding.ids for encoding in tokenizer.encode_batch(texts)
    ]


def test_steps_use_one_tier_and_balance_device_load(spark):
    docs = create_documents_df(spark, [generate_text(n, n % 40) for n in range(3000)])
    sequences_by_step = defaultdict(list)
    for sequence in assemble_sequences(
        pack_documents(docs, layout=PackingLayout((32, 64, 128), 4, min_piece=4))
    ).collect():
        assert len(sequence.token_ids) == 4 * sum(sequence.piece_lengths)
        sequences_by_step[sequence.step_id].append(sequence)
    peak_load_sum = total_load = 0
    for step_sequences in sequences_by_step.values():
        load_by_device = Counter()
        for sequence in step_sequences:
            load_by_device[sequence.device] += sum(
                length**2 for length in sequence.piece_lengths
            )
        assert (
            len({row.tier for row in step_sequences}) == 1
            and sum(row.tier for row in step_sequences) <= 4 * 128
        )
        peak_load_sum = peak_load_sum + max(load_by_device.values())
        total_load = total_load + load_by_device.total()
    assert 4 * peak_load_sum < 1.03 * total_load


def test_edge_case_rows_round_trip_regardless_of_partitioning(spark, fragmented):
    texts = [*EDGE_CASE_TEXTS, generate_text(0, 50_000), *["the same text"] * 200]
    docs = with_conflicting_columns(
        create_documents_df(spark, [*texts, (4, texts[4]), (None, "no id")])
    )
    packed_df = pack_documents(docs, end_id=7, pool_bytes=50_000)
    pieces_by_doc = group_pieces(packed_df.collect(), "doc_id", "start")
    reassembled = {
        doc_id: b"".join(piece.token_ids for piece in group)
        for doc_id, group in pieces_by_doc.items()
    }
    assert reassembled == {
        doc_id: np.array([*token_ids, 7], "<u4").tobytes()
        for doc_id, token_ids in enumerate(reference_token_ids(texts))
    }
    assert rows(packed_df) == rows(
        pack_documents(docs.repartition(5), end_id=7, pool_bytes=50_000)
    )


def test_texts_are_shuffled_once(spark, small_data):
    plan = get_executed_plan(
        pack_documents(read_table(spark, small_data, "documents"), pool_bytes=50_000)
    )
    assert plan.count("Exchange ") == 1


def test_empty_input_returns_no_rows(spark):
    assert not rows(assemble_sequences(pack_documents(create_documents_df(spark, []))))


@pytest.mark.parametrize(
    "settings", [{"tiers": ()}, {"tiers": (0, 8)}, {"devices": 0}, {"max_gap": 1024}]
)
def test_rejects_invalid_layouts(settings):
    with pytest.raises(ValueError, match="positive"):
        PackingLayout(**settings)
