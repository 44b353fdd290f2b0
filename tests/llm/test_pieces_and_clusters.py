"""SentencePiece coding equals the library's; clusters equal plain k-means.  All rows are made up for the tests."""

from __future__ import annotations

import hashlib
import os
import random

import numpy as np
import pytest
import sentencepiece

from courtline.llm import clustering, jobs, piece_bpe

ODD = ["", None, " ", "  two  blanks ", "▁a", "a\x00b", "x" * 100_000, "ab" * 3000 + " " * 777 + "?!...--->>", "\n\n\t\r\n", "<s> </s> <0x41>",
       "é’s don't 12345 3.14", "हिन्दी ภาษา 漢字かな ​� 🙂"]


@pytest.fixture(scope="module")
def model_path() -> str:
    return os.path.join(os.environ["TOKENIZER_DIR"], "piece_bpe_32k.model")


def test_pieces_equal_the_library(spark, scratch, model_path):
    library, pick = sentencepiece.SentencePieceProcessor(model_file=model_path), random.Random(4)
    pieces = [library.id_to_piece(i).replace("▁", " ") for i in range(259, library.get_piece_size())]
    texts = ODD + ["".join(pick.choices(pieces, k=pick.randint(1, 8))) for _ in range(3000)] + ["".join(pick.choices("  aetn\n.,", k=pick.randint(1, 40))) for _ in range(2000)]
    # An additional column has the name of the new one; a row is repeated.
    rows = [(k, text, "old") for k, text in enumerate(texts)] + [(3, texts[3], "old")]
    spark.createDataFrame(rows, "doc_id long, text string, ids string").repartition(4).write.parquet(f"{scratch}/documents.parquet")
    found = jobs.piece_round_trip(spark, scratch).collect()
    assert len(found) == len(rows)
    for row in found:
        ids = library.encode(texts[row["doc_id"]] or "")
        assert (row["n_tokens"], row["ids_sha256"]) == (len(ids), hashlib.sha256(",".join(map(str, ids)).encode()).hexdigest())
        assert row["decoded_sha256"] == hashlib.sha256(library.decode(ids).encode()).hexdigest()


def test_pieces_are_decoded_like_the_library(model_path):
    with open(model_path, "rb") as file:
        coder, library, pick = piece_bpe.PieceBpe(file.read()), sentencepiece.SentencePieceProcessor(model_file=model_path), random.Random(5)
    for _ in range(3000):
        ids = pick.choices([0, 35, 28705, *range(3, 259), *range(400, 700)], k=pick.randint(0, 6))
        assert coder.decode(ids) == library.decode(ids)


def _plain_clusters(points: dict[int, np.ndarray], clusters: int, rounds: int):
    order = sorted(points, key=lambda k: hashlib.sha256(f"3:{k}".encode()).hexdigest())
    centroids = [points[k].tolist() for k in order[:clusters]]

    def nearest(p):
        return min((sum((int(a) - b) ** 2 for a, b in zip(p, c)), k) for k, c in enumerate(centroids))

    for _ in range(rounds):
        best = {key: nearest(p)[1] for key, p in points.items()}
        for k in range(len(centroids)):
            own = [points[key] for key in points if best[key] == k]
            if own:
                centroids[k] = [int(v) // len(own) for v in np.sum(own, axis=0)]
    return {key: nearest(p) for key, p in points.items()}, centroids


@pytest.mark.parametrize("count,spread", [(300, 1.0), (5, 1.0), (200, 0.002)])
def test_clusters_equal_plain_rounds(spark, scratch, count, spread):
    rng = np.random.default_rng(count)
    # A small spread gives many equal vectors, hence ties and empty clusters.
    vectors = (rng.normal(size=(count, 64)) * spread + rng.integers(0, 3, (count, 1)) * spread).astype(np.float32)
    odd = [(900, None), (901, [1.0] * 63), (902, [float("nan")] + [1.0] * 63), (903, [1.0, None] + [1.0] * 62), (904, [float("inf")] * 64)]
    spark.createDataFrame([(k, v.tolist()) for k, v in enumerate(vectors)] + odd, "vec_id long, embedding array<float>").repartition(3).write.parquet(f"{scratch}/embeddings.parquet")
    expected, centroids = _plain_clusters({k: np.floor(v.astype(float) * 1024).astype(int) for k, v in enumerate(vectors)}, 8, 10)
    rows = jobs.vector_clusters(spark, scratch).collect()
    assert {r["vec_id"]: (r["distance"], r["cluster"]) for r in rows} == expected and len(rows) == count
    for row in rows:
        own = [d for d, k in expected.values() if k == row["cluster"]]
        assert (row["cluster_inertia"], row["inertia"]) == (sum(own), sum(d for d, _ in expected.values()))
        assert row["centroid_sha256"] == hashlib.sha256(",".join(map(str, centroids[row["cluster"]])).encode()).hexdigest()


def test_empty_tables_and_vectors_out_of_range(spark, scratch):
    spark.createDataFrame([], "vec_id long, embedding array<float>").write.parquet(f"{scratch}/embeddings.parquet")
    spark.createDataFrame([], "doc_id long, text string").write.parquet(f"{scratch}/documents.parquet")
    assert jobs.vector_clusters(spark, scratch).count() == 0 == jobs.piece_round_trip(spark, scratch).count()
    with pytest.raises(Exception, match="whole numbers up to"):
        clustering.cluster(spark.createDataFrame([(1, [1 << 40, 1], "a")], "vec_id long, vector array<long>, start string"), 2, 1, "start").count()
