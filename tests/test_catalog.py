"""Catalog ingestion, budgets, campaign grouping, status and city resolution."""

import datetime as dt

import pytest

from builders import build, catalog
from promolens.operators import campaigns
from promolens.plans.analysis import PromoAnalysis
from promolens.sources.catalog import catalog_ingest


def ingest(spark, *rows):
    return PromoAnalysis(spark, build(spark, catalog(*rows)))


@pytest.mark.parametrize(
    "text, expected",
    [('"$50,000"', 50000.0), ('"$120,000"', 120000.0), ("$0", 0.0), ("", 0.0), ("-", 0.0),
     ('"$ 6,000 MXN"', 6000.0), ("MXN 5000", 0.0), ('"$6,000.50"', 6000.5), ("20000", 20000.0)],
)
def test_budget_text(spark, text, expected):
    run = ingest(spark, f"P,10,Camp,CDMX,{text},{text},2026-01-02,Ejecutado")
    row = run.catalog_rows().collect()[0]
    assert row["budget_maker"] == expected and row["budget_growth"] == expected


def test_layouts_and_dropped_rows(spark):
    run = ingest(
        spark,
        '"Name, with comma",12,Camp,CDMX,1,2,2026-01-02,Ejecutado',  # quoted comma, current layout
        "Legacy,13,Camp,2026-01-02,Ejecutado",  # legacy layout
        "Six,14,Camp,2026-01-02,Ejecutado,extra",  # six fields: legacy
        "Four,15,Camp,2026-01-02",  # too few fields
        'Bad "quote,16,Camp,CDMX,1,2,2026-01-02,Ejecutado',  # unbalanced quote
        "NoSku,abc,Camp,CDMX,1,2,2026-01-02,Ejecutado",
        "Letter,648066A,Camp,CDMX,1,2,2026-01-02,Ejecutado",
        "Space, 777,Camp,CDMX,1,2,2026-01-02,Ejecutado",
        "NoName,18,,CDMX,1,2,2026-01-02,Ejecutado",
        "BadDate,19,Camp,CDMX,1,2,2026-02-30,Ejecutado",
        "OtherDate,20,Camp,CDMX,1,2,02/01/2026,Ejecutado",
        "   ",
        "",
        "producto,sku,campania,ciudades,presupuesto_marca,presupuesto_crecimiento,fecha,estado",
    )
    rows = {r["sku"]: r for r in run.catalog_rows().collect()}
    assert sorted(rows) == [12, 13, 14, 777, 648066]
    assert rows[12]["product_name"] == "Name, with comma" and rows[12]["cities"] == "CDMX"
    assert rows[13]["cities"] == "" and rows[13]["budget_maker"] == 0.0 and rows[13]["status"] == "Ejecutado"
    assert rows[14]["campaign_date"] == dt.date(2026, 1, 2)


def test_campaign_grouping(spark):
    run = ingest(
        spark,
        "B prod,2,Camp,,100,5,2026-01-02,Pendiente",
        "A prod,1,Camp,GDL,300,1,2026-01-02,Ejecutado",
        "A prod,1,Camp,GDL,300,1,2026-01-02,Ejecutado",
        ",3,Camp,CDMX,200,9,2026-01-02,Ejecutado",
        "C prod,4,Camp,CDMX,1,1,2027-01-02,Pendiente",
    )
    rows = {r["campaign_id"]: r for r in run.campaigns().collect()}
    c = rows["Camp_2026-01-02"]
    assert c["skus"] == [1, 2, 3] and c["product_names"] == ["A prod", "B prod"]
    assert c["cities"] == "GDL" and (c["budget_maker"], c["budget_growth"]) == (300.0, 9.0)
    status = {r["campaign_id"]: (r["status"], r["is_due"]) for r in run.campaign_status().collect()}
    assert status == {"Camp_2026-01-02": ("executed", True), "Camp_2027-01-02": ("pending", False)}
    assert run.campaign_status("CAMP").count() == 2 and run.campaign_status("zzz").count() == 0


@pytest.mark.parametrize(
    "text, expected",
    [
        ("Nacional", {None}),
        ("", {None}),
        ("CDMX", {"Ciudad de México"}),
        ("CDMX, QRO, PUE, MTY, GDL", {"Ciudad de México", "Querétaro", "Puebla", "Monterrey", "Guadalajara"}),
        ("CDMX · Solo Pro Users", {"Ciudad de México"}),
        ("Guadalajara", {"Guadalajara"}),
        ("Timbuctú", {None}),
        ("gdl / mty", {"Guadalajara", "Monterrey"}),
        ("cdmx/Querétaro", {"Ciudad de México", "Querétaro"}),
    ],
)
def test_city_resolution(spark, text, expected):
    quoted = f'"{text}"' if "," in text else text
    run = ingest(spark, f"P,10,Camp,{quoted},1,1,2026-01-02,Ejecutado")
    assert {r["city"] for r in run.cities().collect()} == expected


def test_schema_check_fails_early(spark):
    from promolens.sources.tables import SchemaError, conform

    df = spark.createDataFrame([(1, "x")], "line_no bigint, text string")
    with pytest.raises(SchemaError, match="line"):
        conform(df, "catalog_lines")


def test_campaign_id_format(spark):
    df = spark.createDataFrame([("Día Súper", dt.date(2026, 3, 5))], "n string, d date")
    assert df.select(campaigns.campaign_id_of(df["n"], df["d"])).first()[0] == "Día Súper_2026-03-05"


def test_budget_rules(spark):
    from promolens.config import PromoConfig

    rows = catalog("P,1,Camp,,0,,2026-01-02,Ejecutado", "P,2,Camp,,\"$6,000.50\",5,2026-01-02,Ejecutado",
                   "P,3,Camp,,9000,1,2026-01-02,Ejecutado")
    tables = build(spark, rows)
    top = PromoAnalysis(spark, tables).campaigns().first()
    first = PromoAnalysis(spark, tables, PromoConfig(budget_rule="first")).campaigns().first()
    assert (top["budget_maker"], top["budget_growth"]) == (9000.0, 5.0)
    assert (first["budget_maker"], first["budget_growth"]) == (6000.5, 5.0)


def test_short_lines_are_dropped_in_any_filter_order(spark):
    """A join against the rows pushes its filters below the field-count check."""
    rows = catalog_ingest(build(spark, catalog("only one field", "P,1,A,2026-03-15,Ejecutado")).catalog_lines)
    other = spark.createDataFrame([(1, "Ejecutado")], "sku bigint, status string")
    assert [r["campaign_name"] for r in rows.join(other, ["sku", "status"]).collect()] == ["A"]


def test_closing_one_run_leaves_the_others_usable(spark):
    tables = build(spark, catalog("x", "P,1,A,2026-03-15,Ejecutado"))
    first, second = PromoAnalysis(spark, tables), PromoAnalysis(spark, tables)
    assert first.due().count() == second.due().count() == 1
    first.close()
    assert [r["campaign_name"] for r in second.campaign_status().collect()] == ["A"]
