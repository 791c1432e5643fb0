import tracemalloc

import numpy as np
import pyarrow as pa

from jobscope.llm.chunks import ChunkEncoder, cut_chunks, text_slices


def test_encoding_takes_little_more_memory_than_the_texts():
    texts = pa.array([" some words" * 40_000] * 10)
    encoder = ChunkEncoder(lambda chunk: [len(chunk), 2])
    tracemalloc.start()
    try:
        ends = [encoder.ids(texts[part])[1][-1] for part in text_slices(texts)]
        peak = tracemalloc.get_traced_memory()[1]
    finally:
        tracemalloc.stop()
    assert sum(ends) == 2 * 10 * 80_000
    assert peak < 4 * texts.nbytes


def test_ids_follow_the_chunks_when_kept_ones_are_dropped():
    encoder = ChunkEncoder(list, most=3)
    for texts in (["a b c", None, "b a"], ["", "d e f g"], ["a é, b"], []):
        ids, ends = encoder.ids(pa.array(texts, pa.string()))
        whole = [(text or "").encode() for text in texts]
        assert bytes(ids.astype(np.uint8)) == b"".join(whole)
        assert ends.tolist() == np.cumsum([len(w) for w in whole], dtype=int).tolist()


def test_punctuation_after_an_accented_letter_is_a_chunk():
    assert cut_chunks(pa.array(["olé. ×. ÿ!"])).distinct.to_pylist() == ["olé".encode(), b".", " ×.".encode(), " ÿ".encode(), b"!"]
