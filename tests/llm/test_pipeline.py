"""The corpus pipeline from documents to sequences. All texts are made up."""

import os
import random
from collections import Counter

import numpy as np
import pytest
from pyspark.sql import functions as F

WORDS = [a + b for a in ("ba", "ke", "lo", "mi", "nu", "ra") for b in ("da", "fe", "gi", "po", "tu", "vex")]


def test_all_stages_in_sequence(spark, tmp_path):
    pipeline = pytest.importorskip("corpus_pipeline")
    from tokenizers import Tokenizer

    if "TOKENIZER_DIR" not in os.environ:
        pytest.skip("TOKENIZER_DIR is not set")
    rng = random.Random(1)

    def text(bad):
        words = rng.choices(WORDS, k=60)
        for _ in range(4 * bad):
            words[rng.randrange(60)] = rng.choice(("zorgl", "quwix")) + rng.choice(WORDS)
        return " ".join(words)

    toxic = [int(i % 4 == 0) for i in range(600)]
    texts = [*map(text, toxic)]
    texts += ["call 555-123-4567 now " + text(0), texts[1], texts[1] + " more", None, ""]
    rows = [(i, t, "en", f"s{i % 3}", len(t or "")) for i, t in enumerate(texts)]
    folder = str(tmp_path)
    spark.createDataFrame(rows, "doc_id long, text string, lang string, source string, n_chars long").write.parquet(f"{folder}/documents.parquet")
    spark.createDataFrame(list(enumerate(toxic)), "doc_id long, toxic int").write.parquet(f"{folder}/labels.parquet")
    got = pipeline.run(spark, folder)
    sequences = got.withColumn("file", F.input_file_name()).collect()
    ids = Counter(r.doc_id for r in sequences)
    # Toxic documents are gone, as are copies; the third source is taken in part only.
    assert sum(bool(toxic[i]) for i in ids if i < 600) <= 5 and sum(i % 4 != 0 for i in ids if i < 600) >= 420
    assert 1 in ids and not {601, 602} & ids.keys()
    reader = Tokenizer.from_file(os.path.join(os.environ["TOKENIZER_DIR"], "word_bpe_49k.json"))
    parts = sorted((r.start, r.tokens) for r in sequences if r.doc_id == 600)
    shown = reader.decode(np.frombuffer(b"".join(t for _, t in parts), "<u4").tolist())
    assert "555" not in shown and "phone" in shown
    assert all(len(r.tokens) == 4 * r.length for r in sequences)
    # A file goes through the lengths once.
    for file in {r.file for r in sequences}:
        lengths = [r.length for r in sequences if r.file == file]
        assert lengths == sorted(lengths)
