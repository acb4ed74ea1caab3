"""Fixed parameters of the alert domain.

The crawl box and its grid steps are those of the map crawler; the cache
lifetime is the one the search cache applies to every write.  They are
defaults only: every function that uses them takes them as arguments.
"""

from decimal import Decimal

# Crawl box around the city, in degrees (exact decimals).
BOX_BOTTOM = Decimal("-33.65")
BOX_TOP = Decimal("-33.3")
BOX_LEFT = Decimal("-70.85")
BOX_RIGHT = Decimal("-70.5")
# Grid steps: latitude rows of 0.005 degrees, longitude columns of 0.006.
STEP_LAT = Decimal("0.005")
STEP_LON = Decimal("0.006")

# Lifetime of a cache entry, in seconds.
CACHE_TTL_S = 300

# Search defaults: the index and query type used when a request names none.
DEFAULT_INDEX = "hazards"
DEFAULT_QUERY_TYPE = "match_all"
# Page size of a search that sends no size.
DEFAULT_PAGE_SIZE = 10

# Resampling defaults of the load generator.
DEFAULT_SAMPLE_SIZE = 10000

# Name under which the incident dataset is published in the catalog.
INCIDENT_DATASET = "hazards"

# Folder names of the batch analysis outputs, as downstream readers expect them:
# the exported alert snapshot and the processed incidents.
SNAPSHOT_FOLDER = "eventos_limpios"
INCIDENTS_FOLDER = "eventos_procesados"
# Folder of each count report: by district, by subtype, by district and subtype, by street.
REPORT_FOLDERS = {
    "comuna": "incidentes_por_comuna",
    "tipo": "incidentes_por_tipo",
    "comuna_y_tipo": "incidentes_por_comuna_y_tipo",
    "calle": "incidentes_por_calle",
}

# Alert fields in feed order, and the flat export header.
ALERT_FIELDS = ("uuid", "type", "subtype", "street", "nearBy", "location", "pubMillis")
FLAT_FIELDS = ("uuid", "type", "subtype", "street", "nearBy", "x", "y", "pubMillis")
TSV_HEADER = ("uuid", "type", "subtype", "street", "nearBy", "location.x", "location.y", "pubMillis")
# Optional text fields that the conformer defaults to "" when absent.
DEFAULTED_FIELDS = ("subtype", "street", "nearBy")
