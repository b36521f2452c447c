"""Categories filled from product names: accuracy against the looked-up ones, and rules by hand."""

import pytest
from pyspark.sql import functions as F

from shelfprice import jobs
from shelfprice.operators.fill import fill_categories


def shelf(spark, rows):
    return spark.createDataFrame([(i, *r) for i, r in enumerate(rows)], "id long, nombre string, categoria string, subcategoria string")


def filled(df):
    return [(r.categoria, r.subcategoria) for r in fill_categories(df).orderBy("id").collect()]


@pytest.mark.parametrize("folder", ["sf0.001", "sf0.01", "sf0.1"])
def test_agrees_with_looked_up_categories(spark, data_root, folder):
    data_dir = f"{data_root}/{folder}"
    tree = F.from_json("body", "data struct<product:struct<categoryTree:array<struct<name:string>>>>")
    lookups = spark.read.parquet(f"{data_dir}/category_lookups.parquet").where("status = 200")
    names = lookups.select("sku", tree["data"]["product"]["categoryTree"]["name"].alias("names")).where("size(names) >= 2").dropDuplicates(["sku"])
    urls = spark.read.parquet(f"{data_dir}/shelf_rows.parquet").select("id", F.regexp_extract("url", r"-(\d+)/p$", 1).alias("sku"))
    checked = jobs.fill_categories(spark, data_dir).join(urls, "id").join(names, "sku")
    right = (F.col("categoria") == F.col("names")[0]) & (F.col("subcategoria") == F.col("names")[1])
    share, n = checked.agg(F.avg(right.cast("int")), F.count("*")).first()
    assert n and share >= 0.9, share


@pytest.mark.parametrize("folder", ["sf0.001", "odd"])
def test_every_row_stays_and_present_values_too(spark, data_root, folder):
    rows = spark.read.parquet(f"{data_root}/{folder}/shelf_rows.parquet")
    done = fill_categories(rows).select("id", F.col("categoria").alias("c"), F.col("subcategoria").alias("s"), "category_filled")
    assert done.count() == rows.count()
    both = rows.dropDuplicates(["id"]).join(done, "id")
    changed = both.where("(categoria <> '' and categoria <> c) or (subcategoria <> '' and subcategoria <> s) or c is null or s is null")
    assert changed.count() == 0
    known = rows.where("categoria <> '' and subcategoria <> ''").select(F.col("categoria").alias("c"), F.col("subcategoria").alias("s"))
    assert done.join(known, ["c", "s"], "left_anti").count() == 0


def test_rules_by_hand(spark):
    known = [("Leche Entera", "Frescos", "Leches"), ("Leche Larga Vida", "Frescos", "Leches"), ("Queso Duro", "Frescos", "Quesos"),
             ("Jugo de Naranja", "Bebidas", "Jugos"), ("Dulce de Leche", "Almacén", "Dulces")]
    asked = [("Leche Entera 1 L", None, ""), (" LECHE entera 1 l ", "", None), ("Jugo Leche", "Almacén", ""), ("Queso", None, "Jugos"),
             ("Leche", "Otros", None), ("xyz", None, None), ("", "Bebidas", None)]
    got = filled(shelf(spark, known + asked))
    assert got[:5] == [k[1:] for k in known]
    assert got[5:] == [("Frescos", "Leches"), ("Frescos", "Leches"), ("Almacén", "Dulces"), ("Bebidas", "Jugos"),
                       ("Otros", "Leches"), ("Frescos", "Leches"), ("Bebidas", "Jugos")]


def test_nothing_to_learn_from(spark):
    assert filled(shelf(spark, [("Leche", "Frescos", ""), ("Queso", None, "")])) == [("Frescos", None), (None, None)]
    assert filled(shelf(spark, [])) == []
