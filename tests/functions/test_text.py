from pyspark.sql import functions as F

from dayloom.functions import text
from dayloom.functions.links import VideoSite, extract_channel_id, extract_content_id
from tests.support import evaluate, override_settings


def test_strip_removes_leading_and_trailing_unicode_whitespace(spark):
    padded = [" a b ", "\ta\xa0", "\u202fa\u3000\n", "\xa0", None]
    assert evaluate(spark, text.strip, padded) == ["a b", "a", "a", "", None]


def test_name_normalization_matches_in_python_and_spark(spark):
    names = {
        " Category A ": "category_a",
        "Note \t Title": "note_title",
        "AsleepREM": "asleep_rem",
        "aBcD": "a_bc_d",
        "snippet.resourceId.videoId": "snippet.resource_id.video_id",
    }
    assert [text.normalize_name(name) for name in names] == list(names.values())
    assert evaluate(spark, text.normalize_name_column, names) == list(names.values())


def test_camel_case_splits_only_after_lowercase_letter(spark):
    sports = ["WeightTraining", "EBikeRide"]
    assert evaluate(spark, text.split_camel_case, sports) == [
        "Weight Training",
        "EBike Ride",
    ]


def test_defangs_urls_and_escapes_formulas(spark):
    unsafe = ["=see https://a.example and http://b.example", "a\n=b", "", None]
    sanitized = evaluate(
        spark, lambda value: text.escape_formula(text.defang_urls(value)), unsafe
    )
    assert sanitized == [
        "'=see https[://]a.example and http[://]b.example",
        "a\n=b",
        "",
        None,
    ]


def test_html_entities_are_decoded_exactly_once(spark):
    escaped = [
        ["&amp;lt;", None, "caf&eacute; &#39;&#x1F642;&apos;"],
        [],
        ["plain & simple"],
    ]
    decoded = evaluate(spark, text.decode_entities, escaped, "array<string>")
    assert decoded == [["&lt;", None, "caf\xe9 '\U0001f642'"], [], ["plain & simple"]]


def test_extracts_ids_from_urls(spark):
    content_urls = [
        "/watch?v=abc&list=L1",
        "/playlist?list=L1&v=z",
        "/post/p9",
        "/about",
        "?v=&list=L",
    ]
    assert evaluate(spark, extract_content_id, content_urls) == [
        "abc",
        "L1",
        "p9",
        None,
        None,
    ]
    channel_urls = ["/channel/ch1&x=1", "/channel/a/channel/b", "/user/u1", "/channel/"]
    assert evaluate(spark, extract_channel_id, channel_urls) == [
        "ch1",
        "a/",
        None,
        None,
    ]


def test_channel_urls_use_configured_domain(spark):
    with override_settings(spark, {"spark.dayloom.videoDomain": "clips.example"}):
        site = VideoSite.of(spark)
    urls = evaluate(spark, site.channel_url, ["c1", None])
    assert urls == ["https://www.clips.example/channel/c1", None]
    assert evaluate(spark, lambda url: site.is_channel_url(F.lower(url)), urls) == [
        True,
        None,
    ]


def test_strip_by_column_name_trims_only_possibly_padded_values(spark, monkeypatch):
    def strip_values(texts):
        return evaluate(spark, lambda _: text.strip("value"), texts)

    texts = [
        template.format(space)
        for space in text.WHITE_SPACE
        for template in ("{}a", "a{}", "a{}b")
    ]
    texts += ["", "\xe9", "\x00 "]
    assert strip_values([*texts, None]) == [
        *(value.strip(text.WHITE_SPACE) for value in texts),
        None,
    ]
    monkeypatch.setattr(F, "btrim", lambda *_: F.lit("trimmed"))
    assert strip_values(["a b", "a "]) == ["a b", "trimmed"]
