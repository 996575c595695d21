"""Readers on files the tests write: REST pages, xlsx workbooks, GeoJSON layers, CSV sheets."""

import json
import os
import tempfile
import zipfile

from pyspark.sql import functions as F

from petaspark.plans.feeds import unique_api_records
from petaspark.sources.api import api_records, unreadable_pages
from petaspark.sources.boundaries import read_admin_layers, read_boundary_release, read_village_layer
from petaspark.sources.rest import read_rest_pages
from petaspark.sources.sheet import as_sheet_rows, parse_sheet_exports, read_sheet_export


def _record(i):
    # Made-up API records for the test.
    return {"waktu_sesudah": "2023-11-01 10:00:00", "lokasi_provinsi": "Prov", "lokasi_kabupaten_kota": "Kab",
            "entitas_arah_dukungan": None, "agenda_aktivitas": f"Senam {i}", "entitas_tokoh_internal": "Ani",
            "entitas_nama": "Simpul", "lokasi_spesifik": "Jl é 1", "inserted_at": 1700000000000 + i}


def test_rest_pages_read_every_page(spark):
    folder = tempfile.mkdtemp(prefix="pages-")
    records = [_record(i) for i in range(1001)]
    for page, chunk in ((1, records[:1000]), (2, records[1000:])):
        with open(os.path.join(folder, f"page{page}.json"), "w") as fh:
            json.dump({"status": "ok", "data": {"page": page, "size": 1000, "data": chunk}}, fh,
                      ensure_ascii=page == 1)
    pages = read_rest_pages(spark, "file://" + folder + "/page{page}.json", pages=2,
                            start="2023-11-01 00:00:00", end="2024-01-01 00:00:00")
    recs = api_records(pages)
    assert recs.count() == 1001
    assert recs.where(F.col("lokasi_spesifik") == "Jl é 1").count() == 1001
    assert unique_api_records(pages).count() == 1001


def test_unreadable_pages_are_listed(spark):
    page = json.dumps({"data": {"data": [_record(1)]}})
    bodies = ["not json", '{"data": {}}', '{"data": {"data": []}}', page, page + "x", page + "," + page, page + page, page[:-1], page.replace('"', "'"), None, ""]
    pages = spark.createDataFrame(list(enumerate(bodies)), "fetch_id long, body string")
    assert sorted(r.fetch_id for r in unreadable_pages(pages).collect()) == [0, 1, *range(4, 11)]
    assert [(r.fetch_id, r.agenda_aktivitas) for r in api_records(pages).collect()] == [(3, "Senam 1")]


def _xlsx(path, rows):
    strings = []

    def sid(text):
        if text not in strings:
            strings.append(text)
        return strings.index(text)
    sheet_rows = []
    for r, row in enumerate(rows, start=1):
        cells = []
        for c, value in enumerate(row):
            ref = f"{chr(65 + c)}{r}"
            if value is None:
                continue
            if isinstance(value, (int, float)):
                cells.append(f'<c r="{ref}"><v>{value}</v></c>')
            else:
                cells.append(f'<c r="{ref}" t="s"><v>{sid(value)}</v></c>')
        sheet_rows.append(f'<row r="{r}">{"".join(cells)}</row>')
    ns = 'xmlns="http://schemas.openxmlformats.org/spreadsheetml/2006/main"'
    rel_ns = 'xmlns:r="http://schemas.openxmlformats.org/officeDocument/2006/relationships"'
    with zipfile.ZipFile(path, "w") as z:
        z.writestr("xl/workbook.xml", f'<workbook {ns} {rel_ns}><sheets><sheet name="S" sheetId="1" r:id="rId1"/></sheets></workbook>')
        z.writestr("xl/_rels/workbook.xml.rels",
                   '<Relationships xmlns="http://schemas.openxmlformats.org/package/2006/relationships">'
                   '<Relationship Id="rId1" Type="worksheet" Target="worksheets/sheet1.xml"/></Relationships>')
        z.writestr("xl/worksheets/sheet1.xml", f'<worksheet {ns}><sheetData>{"".join(sheet_rows)}</sheetData></worksheet>')
        z.writestr("xl/sharedStrings.xml",
                   f'<sst {ns}>' + "".join(f"<si><t>{s}</t></si>" for s in strings) + "</sst>")


def _feature(props, kind, coords):
    return {"type": "Feature", "properties": props, "geometry": {"type": kind, "coordinates": coords}}


def test_geojson_layers(spark):
    folder = tempfile.mkdtemp(prefix="layers-")
    sq = [[0.0, 0.0], [1.0, 0.0], [1.0, 1.0], [0.0, 1.0], [0.0, 0.0]]
    villages = {"type": "FeatureCollection", "features": [
        _feature({"KDEPUM": "11.01.01.2001", "WADMKD": "Desa A", "KDCPUM": "11.01.01", "WADMKC": "K",
                  "KDPKAB": "11.01", "WADMKK": "Kab", "KDPPUM": "11", "WADMPR": "Prov"}, "Polygon", [sq]),
        _feature({"KDEPUM": "11.01.01.2002", "WADMKD": "Desa B"}, "MultiPolygon", [[sq], [sq]]),
    ]}
    path = os.path.join(folder, "villages.json")
    with open(path, "w") as fh:
        json.dump(villages, fh)
    rows = sorted(read_village_layer(spark, path).collect(), key=lambda r: r.feature_pos)
    assert [r.feature_pos for r in rows] == [0, 1]
    assert rows[0].geometry == [[sq]] and rows[1].geometry == [[sq], [sq]]
    assert rows[0].kdepum == "11.01.01.2001" and rows[1].wadmpr is None
    prov = os.path.join(folder, "prov.json")
    reg = os.path.join(folder, "reg.json")
    with open(prov, "w") as fh:
        json.dump({"type": "FeatureCollection", "features": [_feature({"KDPPUM": "11", "WADMPR": "P"}, "Polygon", [sq])]}, fh)
    with open(reg, "w") as fh:
        json.dump({"type": "FeatureCollection", "features": [
            _feature({"KDPPUM": "11", "WADMPR": "P", "KDPKAB": "11.01", "WADMKK": "Kota Administrasi X"}, "Polygon", [sq])]}, fh)
    admin = sorted(read_admin_layers(spark, prov, reg).collect(), key=lambda r: r.feature_pos)
    assert [(r.feature_pos, r.level, r.wadmkk) for r in admin] == [(0, "province", None),
                                                                   (1, "regency", "Kota Administrasi X")]


def test_sheet_export_csv(spark):
    folder = tempfile.mkdtemp(prefix="sheet-")
    with open(os.path.join(folder, "sheet.csv"), "w") as fh:
        # Made-up sheet rows for the test.
        fh.write('Index,Tanggal,Provinsi,Kab/Kota,Kegiatan,Koordinat 1,Sumber Data\n')
        fh.write('1,2024-01-05 10:00:00,Prov,Kab,"Senam, pagi\nbersama","-6.2, 106.8",TPN\n')
        fh.write('2,05/01/2024,,,Rapat,,wijaya\n')
    rows = sorted(read_sheet_export(spark, folder).collect(), key=lambda r: r.idx)
    assert [r.idx for r in rows] == ["1", "2"]
    assert rows[0].kegiatan == "Senam, pagi\nbersama" and rows[0].koordinat_1 == "-6.2, 106.8"
    assert rows[1].koordinat_1 is None and rows[0].isu is None


def test_boundary_release_lists_what_it_skips(spark):
    square = [[0, 0, 5], [1, 0, 5], [1, 1, 5], [0, 0, 5]]
    features = [{"properties": {"KDEPUM": "1.1", "WADMKD": " A "}, "geometry": {"type": "Polygon", "coordinates": [square]}},
                {"properties": {"KDEPUM": 7}, "geometry": None}, {"properties": None, "geometry": {"type": "Point", "coordinates": [1, 2]}},
                {"properties": {}, "geometry": {"type": "MultiPolygon", "coordinates": [[square], [square]]}}]
    body = json.dumps({"features": features})
    files = [("a", body), ("b", body[:-9]), ("c", body + " x"), ("d", "[1]"), ("e", None), ("f", '{"features": [NaN]}')]
    rows = read_boundary_release(spark.createDataFrame(files, "file_path string, body string")).collect()
    ring = [[0.0, 0.0], [1.0, 0.0], [1.0, 1.0], [0.0, 0.0]]
    assert [(r.feature_no, r.village_code, r.village, r.geometry) for r in rows if not r.problem] == [(0, "1.1", " A ", [[ring]]), (3, None, None, [[ring], [ring]])]
    assert {(r.file_path, r.feature_no, r.problem) for r in rows if r.problem} == {
        ("a", 1, "no geometry"), ("a", 2, "geometry is a Point"), ("d", None, "no array of features"), *((f, None, "not valid JSON") for f in "bcef")}


def test_sheet_records_keep_their_place_and_characters(spark):
    first = '\ufeffIndex,Catatan,Alamat 1,Kab/Kota\r\n1,x,"Jl ""A"", no. 1\r\nRT 2", Kab \r\n\r\n,,,\r\n4,,back\\slash,\r\n5'
    files = [("a", first), ("b", "Sumber Data,Index\nTPN,9\n"), ("c", ""), ("d", None), ("e", "Index\n")]
    table = spark.createDataFrame(files, "file_path string, body string")
    rows = parse_sheet_exports(table.repartition(4))
    found = {(r.file_path, r.row_no): (r.idx, r.alamat_1, r.kab_kota, r.sumber_data) for r in rows.collect()}
    assert found == {("a", 1): ("1", 'Jl "A", no. 1\r\nRT 2', " Kab ", None), ("a", 4): ("4", "back\\slash", None, None), ("a", 5): ("5", None, None, None),
                     ("b", 1): ("9", None, None, "TPN")}
    assert as_sheet_rows(rows).select("sheet_row").distinct().count() == 4
