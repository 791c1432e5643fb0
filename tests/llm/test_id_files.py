"""Token-id files against the public tokenizer, and the coder's round trips.

All texts here are made up for the tests.
"""

import os
import random
import zlib

import numpy as np
import pytest

from jobscope.llm import context_coder, id_files

needs_tokenizers = pytest.mark.skipif(not os.environ.get("TOKENIZER_DIR"), reason="TOKENIZER_DIR names no tokenizers")


def segment(ids):
    return id_files.Segment(5, 0, np.array([7]), np.array([len(ids)]), np.array(ids, np.uint32))


@pytest.mark.parametrize("n", [0, 1, 2, context_coder.BLOCK_IDS, context_coder.BLOCK_IDS + 1, 20_000])
def test_segments_round_trip(n):
    rng = random.Random(n)
    phrase = [rng.randrange(200_000) for _ in range(50)]
    ids = [phrase[i % 50] if i // 400 % 2 else rng.randrange(2 ** rng.randrange(1, 20)) for i in range(n)]
    packed = id_files.pack_segment(segment(ids))
    back = id_files.unpack_segment(packed)
    assert back.ids.tolist() == ids and (back.start, back.keys.tolist(), back.lengths.tolist()) == (5, [7], [n])


def test_blocks_are_read_alone_and_repeats_cost_little():
    ids = np.tile(np.arange(300), 40)
    shares = context_coder.order_0_shares(np.bincount(ids))
    blocks = context_coder.encode_blocks(ids, shares)
    size = context_coder.BLOCK_IDS
    assert context_coder.decode_blocks(blocks[3:4], [size], shares)[0].tolist() == ids[3 * size : 4 * size].tolist()
    assert 8 * sum(map(len, blocks)) < 5 * len(ids)  # order 0 alone takes 8.2 bits an id


def test_damage_is_noticed():
    packed = bytearray(id_files.pack_segment(segment(range(5000))))
    for at in (20, len(packed) - 9):
        broken = packed.copy()
        broken[at] ^= 4
        with pytest.raises(ValueError, match="damaged"):
            id_files.unpack_segment(bytes(broken))


@needs_tokenizers
def test_files_hold_the_library_ids_in_order(spark, scratch):
    from tokenizers import Tokenizer

    path = os.path.join(os.environ["TOKENIZER_DIR"], "byte_bpe_50k.json")
    library = Tokenizer.from_file(path)
    rng = random.Random(2)
    pieces = ["the", "cat's", "Größe", "été.", " ", "  ", "\n", "x,y", "<|endoftext|>", "١٣", "…", "　", "12", "don't", "😀", "\x1c", "a" * 50]
    texts = [None, "", "a" * 30_000, *("".join(rng.choice(pieces) + rng.choice(["", " "]) for _ in range(rng.randrange(20))) for _ in range(300))]
    rows = [(None if i == 5 else 1000 - 3 * i, t, "x") for i, t in enumerate(texts)]
    table = spark.createDataFrame([*rows, rows[7]], "doc_id bigint, text string, part string").repartition(5)
    found = sorted(id_files.read_id_files(id_files.write_id_files(table, path, scratch, 2)).collect(), key=lambda r: r.start)
    expected = sorted([*rows, rows[7]], key=lambda r: (r[0] is not None, r[0] or 0))
    start = 0
    for row, (key, text, _) in zip(found, expected, strict=True):
        ids = library.encode(text or "", add_special_tokens=False).ids + [2]
        assert (row.doc_id, row.start, row.n_tokens) == (key, start, len(ids))
        assert zlib.crc32(bytes(row.token_ids)) == zlib.crc32(np.array(ids, "<u4").tobytes())
        start += len(ids)
    assert id_files.read_id_files(id_files.write_id_files(table.limit(0), path, scratch, 2)).count() == 0
