"""Column names, types and fixed vocabularies of the school records."""

from __future__ import annotations

from pyspark.sql import types as T

# Columns of the records store as delivered, in table order.
STORE_COLUMNS: list[tuple[str, T.DataType]] = [
    ("record_id", T.LongType()),
    ("loaded_at", T.TimestampNTZType()),
    ("id_estudiante", T.LongType()),
    ("nombre", T.StringType()),
    ("email", T.StringType()),
    ("telefono", T.StringType()),
    ("direccion", T.StringType()),
    ("tipo_usuario", T.StringType()),
    ("fecha_registro", T.TimestampNTZType()),
    ("timestamp", T.TimestampNTZType()),
    ("grupo_id", T.LongType()),
    ("materia", T.StringType()),
    ("nota", T.DoubleType()),
    ("asistencia", T.DoubleType()),
    ("estado_asistencia", T.StringType()),
    ("habilidades", T.StringType()),
    ("tipo_apoyo", T.StringType()),
]

# The fifteen columns of one school record (the store adds record_id and loaded_at).
RECORD_COLUMNS: list[tuple[str, T.DataType]] = STORE_COLUMNS[2:]
RECORD_COLUMN_NAMES: list[str] = [name for name, _ in RECORD_COLUMNS]

TEXT_COLUMNS = [n for n, t in STORE_COLUMNS if isinstance(t, T.StringType)]
MEASURE_COLUMNS = ["nota", "asistencia"]
INTEGER_COLUMNS = ["id_estudiante", "grupo_id"]
DATE_COLUMNS = ["fecha_registro", "timestamp"]

# Column names an uploaded file may carry: the fifteen record columns plus the
# optional date column ``fecha``, which is parsed but never analysed.
KNOWN_UPLOAD_COLUMNS = [
    "id_estudiante", "nombre", "email", "telefono", "direccion", "tipo_usuario",
    "fecha_registro", "timestamp", "fecha", "grupo_id", "materia", "nota",
    "asistencia", "estado_asistencia", "habilidades", "tipo_apoyo",
]

# Roles: student, family member, teacher.
STUDENT = "estudiante"
FAMILY = "familiar"
TEACHER = "docente"
KNOWN_ROLES = [STUDENT, FAMILY, TEACHER]

ABSENT = "ausente"

# A grade below this value fails.
PASSING_GRADE = 3.0

# Field values that CSV reading treats as missing (the pandas defaults).
NA_TOKENS = [
    "", "NA", "N/A", "n/a", "<NA>", "#NA", "#N/A", "#N/A N/A", "NULL", "null",
    "None", "NaN", "nan", "-NaN", "-nan", "1.#IND", "-1.#IND", "1.#QNAN", "-1.#QNAN",
]

# Time-of-day bands of family accesses: name, lower and upper edge in hours.
# Bands are right-closed by default (lower < hour <= upper), so hour 0 is in none.
ACCESS_BANDS = [
    ("Madrugada", 0, 6),
    ("Mañana", 6, 12),
    ("Tarde", 12, 18),
    ("Noche", 18, 24),
]
