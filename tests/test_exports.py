"""Files that jobs write beside their result: the CSV training set, dataset cards, rejected rows,
and API responses."""

import json
import os

import pytest

from textmod.plans import annotation, curation, datasets, moderation
from textmod.sources import sinks

# Made-up texts with everything that a CSV reader can trip over.
TEXTS = ['two "quoted" words', "line\nbreak", "carriage\r\nreturn", " spaces ", "comma, comma", "back\\slash\\", "NA", "tab\tbed"]


@pytest.fixture
def work_dir(tmp_path, monkeypatch):
    for module in (annotation, curation, datasets):
        monkeypatch.setattr(module, "new_work_dir", lambda spark, name: str(tmp_path / name))
    return tmp_path


def test_csv_export_keeps_texts(spark, tmp_path):
    rows = [(t, "hate_speech,toxic", i / 7, 2) for i, t in enumerate(TEXTS)]
    sinks.write_clean_csv(spark.createDataFrame(rows, sinks.CLEAN_CSV_SCHEMA), str(tmp_path / "csv"))
    assert sorted(map(tuple, sinks.read_clean_csv(spark, str(tmp_path / "csv")).collect())) == sorted(rows)


def test_clean_training_set_is_exported(spark, data_root, work_dir):
    rows = curation.clean_auto_labelled(spark, os.path.join(data_root, "sf0.01")).select(*sinks.CLEAN_CSV_COLUMNS)
    exported = sinks.read_clean_csv(spark, str(work_dir / "clean-auto-labelled" / "csv"))
    assert rows.count() == exported.count() > 0
    assert rows.where("text != ''").exceptAll(exported).isEmpty()


def test_dataset_cards_describe_the_published_files(spark, data_root, work_dir):
    counts = datasets.publish_labelled_splits(spark, os.path.join(data_root, "sf0.01")).collect()
    for name in ("comments", "posts"):
        card = spark.read.json(str(work_dir / "published" / name / "card")).first()
        expected = {r.split: r.num_rows for r in counts if r.dataset == name}
        assert {s.split: s.num_rows for s in card.splits} == expected and card.num_rows == sum(expected.values())
        fields = {f["name"] for f in json.loads(card.metadata)["schema"]["fields"]}
        assert fields >= set(spark.read.parquet(str(work_dir / "published" / name / "data")).columns)


def test_responses_carry_verdict_and_labels(spark, data_root):
    d = os.path.join(data_root, "sf0.01")
    decided = {r.request_id: r for r in moderation.decisions_frame(spark, d).collect()}
    responses = moderation.response_json(spark, d).collect()
    assert len(responses) == len(decided)
    for r in responses:
        assert json.loads(r.response) == {"verdict": decided[r.request_id].verdict, "labels": decided[r.request_id].labels or {}}
