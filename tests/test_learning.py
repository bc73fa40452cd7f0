"""Tests for the ML models: prediction coverage, held-out accuracy and data leakage."""

from collections import Counter
from datetime import timedelta
from itertools import pairwise
from statistics import mean

import pytest

from pagemill.learning.change_forecast import forecast_changes
from pagemill.learning.charset_guess import COMMON_CHARSETS, predict_charsets
from pagemill.learning.html_guess import predict_is_html
from pagemill.learning.wrong_charsets import find_wrong_charsets
from pagemill.queries import predictions
from pagemill.queries.predictions import TRAINING_CUTOFF
from tests.brute_force import dataset, results
from tests.brute_force.dataset import groups
from tests.builders import capture, make_dataframe, gzip_members
from tests.comparing import assert_same_rows, collect_rows

AFTER_TRAINING_CUTOFF = TRAINING_CUTOFF + timedelta(days=9)

# All sentences are synthetic test data.
ESTONIAN = "<p>Väike jõgi töötab, žürii sööb šokolaadi ja õunu üle öö. Šokk ja tšekk, garaaž ja dušš.</p>"
RUSSIAN = "<p>Маленькая река работает, а жюри всю ночь ест шоколад и яблоки.</p>"
OTHER_LANGUAGES = [
    (
        "Το μικρό ποτάμι κυλά όλη τη νύχτα. Έχει 20 m² και 18°C.",
        "iso-8859-7",
        "windows-1253",
    ),
    (
        "Mała rzeka płynie całą noc. Zażółć gęślą jaźń, Łódź śpi.",
        "iso-8859-2",
        "windows-1250",
    ),
    ("הנהר הקטן זורם כל הלילה ליד הבית, בWindows®.", "iso-8859-8", "windows-1255"),
    (
        "Küçük ırmak bütün gece akıyor. İşçi çocuğu görüşmüş.",
        "iso-8859-9",
        "windows-1254",
    ),
    (
        "Þetta er lítið fljót við húsið. ©Firma, it´s Brand®, 1ª.",
        "iso-8859-1",
        "windows-1252",
    ),
]


def is_training(record, label):
    return (
        label is not None
        and record.warc_date is not None
        and record.warc_date < TRAINING_CUTOFF
    )


def split_examples(examples):
    """Return the training labels and a mapping of capture ID to label for the held-out examples."""
    train_labels = [label for record, label in examples if is_training(record, label)]
    return train_labels, {
        record.capture_id: label
        for record, label in examples
        if not is_training(record, label)
    }


def assert_same_body_same_prediction(data, rows):
    bodies = {record.capture_id: record.body for record in data.captures}
    assert len(
        {(bodies[capture_id], predicted) for capture_id, _, predicted in rows}
    ) == len({bodies[row[0]] for row in rows})


@pytest.mark.parametrize("name", ["sample", "awkward"])
def test_charset_predictions(spark, datasets, name):
    data = dataset.load(datasets[name])
    non_ascii = [
        r for r in data.captures if r.selected and r.body and not r.body.isascii()
    ]
    train_labels, held_out = split_examples(
        [
            (
                r,
                (
                    r.charset.lower()
                    if r.declared and r.charset.lower() in COMMON_CHARSETS
                    else None
                ),
            )
            for r in non_ascii
        ]
    )
    rows = collect_rows(predictions.learn_charsets(spark, datasets[name]))
    assert Counter(row[:2] for row in rows) == Counter(held_out.items())
    assert {row[2] for row in rows} <= set(train_labels)
    assert_same_body_same_prediction(data, rows)
    majority_class = Counter(train_labels).most_common(1)[0][0]
    errors = sum(label not in (None, predicted) for _, label, predicted in rows)
    assert (
        errors
        <= sum(label not in (None, majority_class) for label in held_out.values()) / 5
    )


def test_html_predictions(spark, datasets):
    def get_label(record):
        media_type = results.media_type(record)
        return (
            None
            if media_type in ("", "application/octet-stream")
            else "html" in media_type
        )

    data = dataset.load(datasets["sample"])
    _, held_out = split_examples(
        [(r, get_label(r)) for r in data.captures if r.has_http and r.body]
    )
    rows = collect_rows(predictions.learn_html_detection(spark, datasets["sample"]))
    assert Counter(row[:2] for row in rows) == Counter(held_out.items())
    assert_same_body_same_prediction(data, rows)
    for expected in (True, False):
        assert (
            mean(
                predicted == expected
                for _, label, predicted in rows
                if label is expected
            )
            >= 0.9
        )


def test_change_forecasts(spark, datasets):
    valid_pages = [
        p
        for p in dataset.load(datasets["sample"]).pages
        if p.http_status == 200 and p.html and p.warc_date
    ]
    histories = groups(
        sorted(valid_pages, key=lambda page: (page.warc_date, page.capture_id)),
        "address",
    )
    examples = [
        (page, page.html != previous.html)
        for _, pages in histories
        for previous, page in pairwise(pages)
    ]
    train_labels, held_out = split_examples(examples)
    rows = collect_rows(predictions.learn_page_changes(spark, datasets["sample"]))
    assert Counter(row[:2] for row in rows) == Counter(held_out.items())
    assert all(0 <= row[2] <= 1 for row in rows)
    base_rate = mean(train_labels)
    brier_score = mean((row[1] - row[2]) ** 2 for row in rows)
    baseline_score = mean((row[1] - base_rate) ** 2 for row in rows)
    assert brier_score < 0.8 * baseline_score


def test_forecast_has_no_leakage_from_current_text_or_future_captures(spark):
    def make_history(host, texts):
        days = (TRAINING_CUTOFF + timedelta(days=day) for day in range(-3, 9))
        return [
            capture(f"http://{host}/", text.encode(), warc_date=day)
            for text, day in zip(texts, days)
        ]

    stable = make_history("calm", "aabbbb")
    changing = make_history("busy", "aabcde")
    records_df = make_dataframe(
        spark, "http_records", stable + changing + make_history("other", "abc")
    )
    forecasts = {
        capture_id: prob
        for capture_id, _, prob in collect_rows(
            forecast_changes(records_df, TRAINING_CUTOFF)
        )
    }
    assert forecasts[stable[3]["capture_id"]] == forecasts[changing[3]["capture_id"]]


def test_models_fall_back_with_insufficient_training_data(spark):
    held_out = [
        capture(body=b"\xff", warc_date=AFTER_TRAINING_CUTOFF),
        capture(body=b"\xfe", warc_date=AFTER_TRAINING_CUTOFF),
    ]
    held_out_df = make_dataframe(spark, "http_records", held_out)
    assert_same_rows(
        predict_charsets(held_out_df, TRAINING_CUTOFF).select("predicted"),
        [(None,)] * 2,
    )
    assert_same_rows(
        predict_is_html(held_out_df, TRAINING_CUTOFF).select("predicted"),
        [(False,)] * 2,
    )
    assert_same_rows(
        forecast_changes(held_out_df, TRAINING_CUTOFF).select("probability"), [(0.5,)]
    )

    single_class_df = make_dataframe(
        spark,
        "http_records",
        [*held_out, capture(body=b"\xff", content_type="text/html;charset=KOI8-R")],
    )
    assert_same_rows(
        predict_charsets(single_class_df, TRAINING_CUTOFF).select("predicted"),
        [("koi8-r",)] * 2,
    )


def test_flags_only_incorrectly_declared_charsets(spark):
    def make_page(body, declared_charset):
        return capture(body=body, content_type=f"text/html; charset={declared_charset}")

    correct = [
        make_page(text.encode(), "utf-8")
        for text in (ESTONIAN, RUSSIAN)
        for _ in range(20)
    ]
    correct += [
        make_page(ESTONIAN.encode(charset), charset)
        for charset in ("windows-1257", "iso-8859-15", "utf-16", "gb18030")
    ]
    correct += [
        make_page(RUSSIAN.encode(charset), charset)
        for charset in ("koi8-r", "windows-1251")
    ]
    correct += [
        make_page(b"<p>plain</p>", "koi8-r"),
        make_page(gzip_members(RUSSIAN.encode()), "latin1"),
    ]
    correct += [
        make_page(
            "<meta charset=iso-8859-7><p>μικρό ποτάμι</p>".encode("iso-8859-7"),
            "iso-8859-7",
        )
    ]
    correct += [
        make_page(f"<p>{text}</p>".encode(charset), charset)
        for text, *charsets in OTHER_LANGUAGES
        for charset in charsets
    ]
    correct += [
        make_page(ESTONIAN.encode(charset), charset)
        for charset in ("utf-16le", "utf-16be")
    ]
    mislabelled = [
        *(
            (make_page(text.encode(charset), declared_charset), charset, "lost_markup")
            for text in ("<p>plain</p>", ESTONIAN)
            for charset in ("utf-16le", "utf-16be")
            for declared_charset in ("utf-8", "iso-8859-1")
        ),
        (make_page(ESTONIAN.encode(), "latin1"), "utf-8", "valid_utf8"),
        (make_page(ESTONIAN.encode("utf-16"), "latin1"), "utf-16", "byte_order_mark"),
        (make_page(b"<p>plain</p>", "utf-16"), "utf-8", "lost_markup"),
        (
            make_page(f"<meta charset=cp1257>{ESTONIAN}".encode("cp1257"), "latin1"),
            "cp1257",
            "meta_tag",
        ),
        (
            make_page(ESTONIAN.encode("iso-8859-15"), "latin1"),
            "iso-8859-15",
            "character_use",
        ),
        (
            make_page(ESTONIAN.encode("cp1257"), "windows-1251"),
            "windows-1257",
            "character_use",
        ),
        (
            make_page(RUSSIAN.encode("koi8-r"), "windows-1251"),
            "koi8-r",
            "character_use",
        ),
        (make_page(RUSSIAN.encode() + b"\xd0", "latin1"), "utf-8", "character_use"),
    ]
    flagged_df = find_wrong_charsets(
        make_dataframe(
            spark, "http_records", correct + [row for row, *_ in mislabelled] * 2
        )
    )
    expected = [(row["capture_id"], *finding) for row, *finding in mislabelled]
    assert_same_rows(
        flagged_df.select("capture_id", "likely_charset", "evidence"), expected
    )


def test_detects_mislabelled_pages_in_sample_dataset(spark, datasets):
    counts = Counter(
        collect_rows(
            predictions.detect_wrong_charsets(spark, datasets["sample"]).select(
                "likely_charset"
            )
        )
    )
    assert counts["iso-8859-15",] == 43
