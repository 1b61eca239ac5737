"""The site profile: the portal's labels, headings and patterns.

These values must equal what the portal prints, so they are kept together
here, in their natural order, as plain text.  All patterns are matched case
insensitively on whitespace-normalised text."""

from dataclasses import dataclass, field

# Count patterns; group 1 is the number.
QUOTA = r"Kuota\s*:?\s*(\d+)"
APPLICANTS = r"Pelamar\s*:?\s*(\d+)"
WORKDAYS_CARD = r"(\d+)\s*hari\s*/?\s*minggu"
WORKDAYS_DETAIL = r"(\d+)\s*hari(?:\s*kerja)?\s*(?:per|/)\s*minggu"
DAYS_OFF_CARD = r"Hari Libur\s+(.+?)(?=\s+(?:Kuota|Pelamar|$))"

# Declared totals on a results page.
PROGRESS = r"Menampilkan\s+(\d+)\s+dari\s+(\d+)\s+lowongan"
TOTAL_FOUND = r"Ditemukan\s+(\d+)\s+lowongan"
TOTAL_PLAIN = r"Total\s+(\d+)\s+lowongan"

# Listing pages live under this path.
DETAIL_PATH = "/magang-nasional/lowongan/"
SITE_ROOT = "https://lowongan.example/"

# Location phrase: a city or regency name up to one of these stop words.
LOCATION_PREFIXES = ["Kota", "Kabupaten"]
LOCATION_STOPS = [r"Diploma", r"Sarjana", r"Profesi", r"\d+\s*hari", r"Kuota", r"Pelamar",
                  r"Hari Libur", r"Program studi", r"Tingkat pendidikan",
                  r"Deskripsi Lowongan"]

# Education levels in the portal's fixed order.
EDUCATION_LEVELS = ["Diploma", "Sarjana", "Profesi"]

# Headings that name the site rather than a listing.
GENERIC_HEADINGS = ["lowongan magang", "maganghub"]

SKILLS_HEADING = "Skill yang Bakal Kamu Dapat"

# Detail page sections: name, start heading, end headings (earliest wins).
SECTIONS = [
    ("description", "Deskripsi Lowongan",
     ["Kualifikasi", "Program studi", "Tingkat pendidikan", SKILLS_HEADING, "Hari Libur",
      "Lokasi Magang", "Durasi Magang"]),
    ("qualification", "Kualifikasi",
     ["Program studi", "Tingkat pendidikan", SKILLS_HEADING, "Hari Libur", "Lokasi Magang",
      "Durasi Magang"]),
    ("programs", "Program studi",
     ["Tingkat pendidikan", "Hari kerja", SKILLS_HEADING, "Deskripsi Lowongan",
      "Lokasi Magang"]),
    ("education_section", "Tingkat pendidikan",
     ["Program studi", "Hari kerja", SKILLS_HEADING, "Deskripsi Lowongan", "Lokasi Magang"]),
    ("skills", SKILLS_HEADING,
     ["Hari Libur", "Lokasi Magang", "Durasi Magang", "Kuota", "Pelamar"]),
    ("days_off", "Hari Libur",
     ["Lokasi Magang", "Durasi Magang", "Kuota", "Pelamar", "Lamar Sekarang"]),
    ("address", "Lokasi Magang",
     ["Durasi Magang", "Kuota", "Pelamar", "Lamar Sekarang"]),
    ("organizer", "Penyelenggara",
     ["Deskripsi Lowongan", "Kualifikasi", "Program studi", "Tingkat pendidikan",
      "Lokasi Magang"]),
]

# The notice the portal appends to every address.
ADDRESS_NOTICE = "Alamat detail dikasih setelah lamaranmu diterima."

# Competition bands on the rounded applicants-per-seat ratio (upper bounds, inclusive).
BAND_LOW, BAND_MEDIUM, BAND_HIGH, BAND_VERY_HIGH = (
    "Relatif rendah", "Sedang", "Tinggi", "Sangat tinggi")
BAND_BOUNDS = [(5.0, BAND_LOW), (10.0, BAND_MEDIUM), (20.0, BAND_HIGH)]

STATUS_OK = "Berhasil"
STATUS_FAILED = "Gagal"
EMPTY_DETAIL_ERROR = "RuntimeError: Isi halaman detail kosong."

# Search facets, in the order the portal's URL carries them.
FACET_EDUCATION = "education_level"
FACET_CITY = "city_id"
FACET_PROGRAM = "study_program"
DEFAULT_SORT = "most_applicants"

# Network calls worth keeping: URL keywords of the data API.
API_RESOURCE_TYPES = ["fetch", "xhr"]
API_KEYWORDS = ["lowongan", "vacancy", "internship", "magang", "search", "page", "pagination"]

# Next-page control tiers.
NEXT_ARIA_LABELS = ["Go to next page", "Next page", "Halaman berikutnya"]
NEXT_TEXT_PATTERNS = [r"(muat|lihat|tampilkan).*lebih.*banyak",
                      r"(lihat|tampilkan).*lowongan.*lain", r"load.*more",
                      r"lowongan.*lainnya", r"berikutnya", r"selanjutnya", r"next"]
# (attribute, substring) hints, in preference order.
NEXT_HINTS = [("aria_label", "next"), ("aria_label", "berikut"), ("title", "next"),
              ("test_id", "next"), ("test_id", "load"), ("class_name", "load-more"),
              ("class_name", "pagination-next")]


@dataclass(frozen=True)
class CrawlRules:
    """Rules that differ between crawler generations."""

    max_attempts: int = 3            # detail attempts that count
    empty_body_fails: bool = True    # an empty detail page is a failure
    keep_last: bool = True           # final dedup keeps the latest row per URL
    title_tiebreak: bool = True      # rank ties broken by title
    card_titles: bool = True         # titles may come from card text
    city_fallback: bool = True       # location falls back to the search city
    strict: bool = True              # publish only complete (or unknown) runs
    extra: dict = field(default_factory=dict)


CURRENT = CrawlRules()
SECOND_GENERATION = CrawlRules(max_attempts=1, empty_body_fails=False, keep_last=False,
                               title_tiebreak=False, strict=False)
FIRST_GENERATION = CrawlRules(max_attempts=1, empty_body_fails=False, keep_last=False,
                              title_tiebreak=False, card_titles=False, city_fallback=False,
                              strict=False)
