"""Misspelt city words and what they are taken for."""

from builders import T, build, catalog
from promolens.plans.analysis import PromoAnalysis


def checked(spark, *texts, **tables):
    cat = catalog(*(f'P,{i + 1},C{i},"{text}",,,{T},Ejecutado' for i, text in enumerate(texts)))
    run = PromoAnalysis(spark, build(spark, cat, **tables))
    rows = run.city_word_check().collect()
    run.close()
    return sorted((r[0].split("_")[0], *r[1:]) for r in rows)


def test_words_and_suggestions(spark):
    got = checked(
        spark, "CDMX, Guadalajra ,guadalajra", "Queretáro", "", "Nacional · Pueblo", "gdl·MTTY Solo Pro Users/ , pue", "monterrey", "GDL")
    assert got == [
        ("C0", "guadalajra", 1, "guadalajara", "Guadalajara", False),
        ("C1", "queretáro", 1, "queretaro", "Querétaro", True),  # as near as the accented form, and first of the two
        ("C4", "mtty", 1, "mty", "Monterrey", False),
        ("C5", "monterrey", 6, "mty", "Monterrey", True),
    ]


def test_a_new_alias_removes_its_rows(spark):
    assert checked(spark, "Leon") and checked(spark, "Leon", aliases=[("leon", "León")]) == []


def test_without_aliases(spark):
    assert checked(spark, "Leon", aliases=[]) == [("C0", "leon", None, None, None, True)]
