"""Explicit schemas of the input tables and of the published result.

Reading with these schemas means no inference pass over the data and a job
that fails fast when an input changes shape."""

from pyspark.sql import types as T

SEARCHES = T.StructType([
    T.StructField("search_id", T.StringType()),
    T.StructField("city", T.StringType()),
    T.StructField("city_id", T.StringType()),
    T.StructField("education", T.StructType([
        T.StructField("id", T.StringType()), T.StructField("label", T.StringType())])),
    T.StructField("programs", T.ArrayType(T.StructType([
        T.StructField("id", T.StringType()), T.StructField("label", T.StringType())]))),
    T.StructField("keyword", T.StringType()),
    T.StructField("sort", T.StringType()),
    T.StructField("created_at", T.TimestampNTZType()),
])

RUNS = T.StructType([
    T.StructField("run_id", T.StringType()),
    T.StructField("search_id", T.StringType()),
    T.StructField("scraped_at", T.TimestampNTZType()),
    T.StructField("crawler", T.StringType()),
])

CAPTURES = T.StructType([
    T.StructField("capture_id", T.LongType()),
    T.StructField("run_id", T.StringType()),
    T.StructField("kind", T.StringType()),
    T.StructField("url", T.StringType()),
    T.StructField("page_no", T.IntegerType()),
    T.StructField("attempt", T.IntegerType()),
    T.StructField("captured_at", T.TimestampNTZType()),
    T.StructField("html", T.StringType()),
    T.StructField("text", T.StringType()),
    T.StructField("error", T.StringType()),
])

NETWORK_LOG = T.StructType([
    T.StructField("event_id", T.LongType()),
    T.StructField("run_id", T.StringType()),
    T.StructField("seq", T.LongType()),
    T.StructField("direction", T.StringType()),
    T.StructField("resource_type", T.StringType()),
    T.StructField("method", T.StringType()),
    T.StructField("url", T.StringType()),
    T.StructField("post_data", T.StringType()),
    T.StructField("status", T.IntegerType()),
    T.StructField("logged_at", T.TimestampNTZType()),
])

_ROW_LOG_TEXT = ["title", "organizer", "location", "address", "education", "programs",
                 "workdays", "days_off", "quota", "applicants", "description",
                 "qualification", "skills", "url", "status", "attempts", "error"]

SCRAPED_ROWS = T.StructType(
    [T.StructField("run_id", T.StringType()), T.StructField("seq", T.LongType())]
    + [T.StructField(c, T.StringType()) for c in _ROW_LOG_TEXT]
)

SAVED_FILES = T.StructType([
    T.StructField("file_path", T.StringType()),
    T.StructField("written_at", T.TimestampNTZType()),
    T.StructField("content", T.StringType()),
])

TABLES = {
    "searches": SEARCHES,
    "runs": RUNS,
    "captures": CAPTURES,
    "network_log": NETWORK_LOG,
    "scraped_rows": SCRAPED_ROWS,
    "saved_files": SAVED_FILES,
}

# Published result columns in the current 24-column order: (internal name,
# header written to CSV files, Spark type).
RESULT_COLUMNS = [
    ("rank", "peringkat_peluang", T.LongType()),
    ("title", "judul_posisi", T.StringType()),
    ("organizer", "penyelenggara", T.StringType()),
    ("location", "lokasi", T.StringType()),
    ("address", "lokasi_detail", T.StringType()),
    ("education", "tingkat_pendidikan", T.StringType()),
    ("programs", "program_studi", T.StringType()),
    ("workdays", "hari_kerja_per_minggu", T.LongType()),
    ("days_off", "hari_libur", T.StringType()),
    ("quota", "kuota", T.LongType()),
    ("applicants", "jumlah_pelamar", T.LongType()),
    ("description", "deskripsi", T.StringType()),
    ("qualification", "kualifikasi", T.StringType()),
    ("skills", "skill_yang_didapat", T.StringType()),
    ("url", "url", T.StringType()),
    ("status", "status_scraping", T.StringType()),
    ("attempts", "jumlah_percobaan", T.LongType()),
    ("error", "error", T.StringType()),
    ("ratio", "rasio_pelamar_per_kuota", T.DoubleType()),
    ("chance_pct", "estimasi_peluang_sederhana_persen", T.DoubleType()),
    ("band", "kategori_persaingan", T.StringType()),
    ("search_city", "kota_filter", T.StringType()),
    ("search_city_id", "city_id_filter", T.StringType()),
    ("scraped_at", "tanggal_scraping", T.TimestampNTZType()),
]
RESULT_NAMES = [c[0] for c in RESULT_COLUMNS]
RESULT_HEADERS = [c[1] for c in RESULT_COLUMNS]
HEADER_OF = {c[0]: c[1] for c in RESULT_COLUMNS}

# The three published layouts, by the columns each omits.
LAYOUT_CURRENT = RESULT_HEADERS
LAYOUT_SECOND = [h for h in RESULT_HEADERS if h not in ("jumlah_percobaan", "city_id_filter")]
LAYOUT_FIRST = [h for h in LAYOUT_SECOND if h != "kota_filter"]
LAYOUTS = {24: LAYOUT_CURRENT, 22: LAYOUT_SECOND, 21: LAYOUT_FIRST}

# Row-log / listing columns (published result without rank and scores).
LISTING_NAMES = ["title", "organizer", "location", "address", "education", "programs",
                 "workdays", "days_off", "quota", "applicants", "description",
                 "qualification", "skills", "url", "status", "attempts", "error"]
