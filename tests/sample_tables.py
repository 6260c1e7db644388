"""Small raw tables with the awkward rows the pipeline must handle.

All names, codes, dates and amounts here are made up for the tests.
"""

from __future__ import annotations

import datetime as dt

L1, L2, L3 = "20230102031500", "20240102031500", "20250102031500"

LONG_NAME = "N" * 151
LONG_CITY = "C" * 51

CUSTOMERS = [
    # load, ID, Nombre, Ubicacion, Segmento
    (L1, "1", "Ana Ruiz", "Lima", "Grande"),
    (L1, " 2 ", "Bob Paz", "Cusco", "Pequeño"),
    (L1, "2", "Bob Paz", "Cusco", "Pequeño"),
    (L1, "3.0", "Cid Soto", "lima", "Grande "),
    (L1, "C-9", "Junk Code", "Lima", "Grande"),
    (L1, "", "No Code", "Lima", "Grande"),
    (L1, "4", LONG_NAME, "Lima", "Grande"),
    (L1, "5", None, "", "Mediano"),
    (L1, "6", "Dup Uno", "Lima", "Grande"),
    (L1, "6", "Dup Uno", "Cusco", "Grande"),
    (L1, "7", "Big Account", LONG_CITY, "Corporativo"),
    (L1, "7", "Big Account", LONG_CITY, "Corporativo"),
    (L2, "1", "Ana Ruiz", "Cusco", "Grande"),
    (L2, "3", "Cid Soto", "lima", "Grande "),
    (L2, "7", "Big Account", "Lima", "Corporativo"),
    (L2, "8", "Dan Vega", "Lima", "Mediano"),
    (L2, "6", "Dup Uno", "Lima", "Grande"),
    (L3, "1", "Ana Ruiz", "Cusco", None),
    (L3, "2", "Bob Paz", "Cusco", "Pequeño"),
    (L3, "7", "Big Account", "Lima", "Corporativo"),
    (L3, "8", "Dan Vega", "Lima", "Mediano"),
    (L3, "9", "Eva Luna", "Puno", "Mediano"),
]

PRODUCTS = [
    # load, ID, Nombre, Categoria, Precio
    (L1, "10", "Martillo", "Ferretería", "12.5"),
    (L1, "11", "Pala", "Jardín", "N/D"),
    (L1, "12", None, "Jardín", "3"),
    (L1, "13", "Maceta", None, "4.25"),
    (L1, "14", "Martillo", "ferretería", "1e1"),
    (L2, "10", "Martillo", "Ferretería", "13.000000000000005"),
    (L2, "11", "Pala", "Jardín", "20"),
    (L2, "14", "Martillo", "ferretería", "10"),
    (L3, "10", "Martillo", "Ferretería", "13"),
    (L3, "11", "Pala", "Jardín", "20"),
    (L3, "13", "Maceta", "Jardín", "4.25"),
    (L3, "14", "Martillo", "ferretería", "12,50"),
]

INVOICES = [
    # load, ID, Fecha, ClienteID, ProductoID, Cantidad, Total
    (L1, "100", "2022-05-01", "1", "10", "2", "25.00"),
    (L1, "101", "2022-1-5", "1", "10", "1", "12.50"),
    (L1, "102", "2022-05-02", "99", "10", "1", "12.50"),
    (L1, "103", "2022-05-03", "2", "10", "1", "12.50"),
    (L1, "103", "2022-05-03", "2", "10", "1", "13.50"),
    (L1, "104", "2022-05-04", "2", "10", "3000000000", "1.00"),
    (L1, "105", "2022-12-30", "7", "10", "-1", "-12.50"),
    (L1, "105", "2022-12-30", "7", "10", "-1", "-12.50"),
    (L1, "F-1", "2022-05-05", "1", "10", "1", "1"),
    (L1, "106", "2022-05-06", "", "10", "1", "1"),
    (L2, "100", "2022-05-01", "1", "10", "2", "26.00"),
    (L2, "105", "2022-12-30", "7", "10", "-1", "-12.50"),
    (L2, "107", "2022-06-01", "8", "14", "dos", "N/A"),
    (L2, "108", "2023-03-03", "3", "14", "4", "40"),
    (L3, "105", "2022-12-30", "7", "10", "-1", "-12.50"),
    (L3, "107", "2022-06-01", "8", "14", "5", "50"),
    (L3, "108", "2023-03-03", "3", "14", "4", "40"),
    (L3, "109", "2024-02-29", "9", "13", "1", "4.25"),
    (L3, "110", "2024-07-07", "7", "11", "2", "40"),
]

CONTROLS = [
    (L1, "customers", "c1.csv", dt.datetime(2023, 1, 2, 1, 0)),
    (L1, "products", "p1.csv", dt.datetime(2023, 1, 2, 1, 0)),
    (L1, "invoices", "i1.csv", dt.datetime(2023, 1, 2, 1, 0)),
    (L1, "invoices", "i1.csv", dt.datetime(2023, 1, 2, 2, 0)),
    (L2, "customers", "c2.csv", dt.datetime(2024, 1, 2, 1, 0)),
    (L2, "products", "p2.csv", dt.datetime(2024, 1, 2, 1, 0)),
    (L2, "invoices", "i2.csv", dt.datetime(2024, 1, 2, 1, 0)),
    (L3, "customers", "c3.csv", dt.datetime(2025, 1, 2, 1, 0)),
    (L3, "products", "p3.csv", dt.datetime(2025, 1, 2, 1, 0)),
    (L3, "invoices", "i3.csv", dt.datetime(2025, 1, 2, 1, 0)),
]


def write_tables(spark, folder: str) -> str:
    spark.createDataFrame(CUSTOMERS, "load_date string, ID string, Nombre string, Ubicacion string, Segmento string") \
        .write.parquet(f"{folder}/customer_snapshots.parquet")
    spark.createDataFrame(PRODUCTS, "load_date string, ID string, Nombre string, Categoria string, Precio string") \
        .write.parquet(f"{folder}/product_snapshots.parquet")
    spark.createDataFrame(
        INVOICES,
        "load_date string, ID string, Fecha string, ClienteID string, ProductoID string, Cantidad string, Total string",
    ).write.parquet(f"{folder}/invoice_snapshots.parquet")
    spark.createDataFrame(CONTROLS, "load_date string, source string, file_name string, received_at timestamp") \
        .write.parquet(f"{folder}/load_controls.parquet")
    return folder
