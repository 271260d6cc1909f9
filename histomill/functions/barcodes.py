"""SQL expressions for parsing slide paths and the sample barcodes in their file names."""

from string import ascii_lowercase, ascii_uppercase

from histomill.functions.sql import decode, literal

SLIDE_SUFFIX = ".svs"

# Site and participant, sample code and vial, portion, slide code, then a dot.
BARCODE_PATTERN = r"(?i)TCGA-\w{2}-\w{4}-\d{2}[A-Z]-\d+[A-Z]?-[A-Z]{2}\d+\."

# The names of the TCGA sample type codes that occur in lung studies.
SAMPLE_TYPES = {
    "01": "Primary Tumor",
    "02": "Recurrent Tumor",
    "06": "Metastatic",
    "11": "Solid Tissue Normal",
    "12": "Buccal Cell Normal",
    "14": "Bone Marrow Normal",
}

_PATIENT_LENGTH = 12
_SAMPLE_LENGTH = 16


def strip_whitespace(path: str) -> str:
    """Trim spaces, tabs and line endings, with a fast path since most paths need no trimming."""
    is_trimmed = f"ascii({path}) > 32 AND {is_slide_file(path)}"
    return rf"if({is_trimmed}, {path}, btrim({path}, ' \t\r\n'))"


def is_slide_file(path: str) -> str:
    """Check whether the path has the slide file extension (case-sensitive)."""
    return f"endswith({path}, {literal(SLIDE_SUFFIX)})"


def slide_name(path: str) -> str:
    """Extract the slide key, which is the file name without its extension."""
    n_bytes = f"octet_length({path}) - {len(SLIDE_SUFFIX)}"
    return _file_name(f"string(left(binary({path}), {n_bytes}))")


def has_barcode(path: str) -> str:
    """Check whether the file name contains a barcode, ignoring parent folders."""
    return f"{_file_name(path)} RLIKE {literal(BARCODE_PATTERN)}"


def extract_barcode(path: str) -> str:
    """Extract the first barcode in the file name verbatim, or an empty string if there is none."""
    return f"regexp_extract({_file_name(path)}, {literal(BARCODE_PATTERN)}, 0)"


def ascii_upper(barcode: str) -> str:
    """Uppercase an ASCII barcode. Avoids ``upper``, whose Unicode tables take seconds per JVM to load."""
    uppercased = f"translate({barcode}, '{ascii_lowercase}', '{ascii_uppercase}')"
    return f"if({barcode} RLIKE '[a-z]', {uppercased}, {barcode})"


def parse_barcode_fields(barcode: str, path: str) -> dict[str, str]:
    """Return expressions for a barcode's patient, sample and slide fields, keyed by column name.

    The sample id is read at the patient id's first occurrence in the path, possibly a folder name.
    """
    patient = f"left({barcode}, {_PATIENT_LENGTH})"
    code = f"substr({barcode}, {_PATIENT_LENGTH + 2}, 2)"
    patient_pos = f"instr({path}, {patient})"
    sample = f"if({patient_pos} > 0, substr({path}, {patient_pos}), {barcode})"
    return {
        "patient": patient,
        "sample_id": f"left({sample}, {_SAMPLE_LENGTH})",
        "sample_type_code": code,
        "sample_type": decode(code, SAMPLE_TYPES, default=f"concat('Code-', {code})"),
        "slide_type": f"left(substring_index({barcode}, '-', -1), 2)",
    }


def tissue_site(patient: str) -> str:
    """Extract the tissue source site code, or "unknown" for a malformed patient id."""
    well_formed = (
        f"startswith({patient}, 'TCGA-') AND length({patient}) = {_PATIENT_LENGTH}"
    )
    return f"if({well_formed}, substr({patient}, 6, 2), 'unknown')"


def _file_name(path: str) -> str:
    return f"substring_index({path}, '/', -1)"
