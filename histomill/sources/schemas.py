"""Declared schemas. Nothing is inferred, so codes keep their zeros and reads start no job."""

ANNOTATIONS = """
    patient string, slide string, gcs_path string, source_bucket string, sample_id string,
    sample_type_code string, sample_type string, slide_type string, cancer_type string,
    driver int, mutated int, protein_change string, driver_category string, mutation_class string
"""

TABLES = {
    "slide_listing": "gcs_path string, source_bucket string, size_bytes long, listed_at timestamp",
    "driver_mutations": """
        sheet_row long, patient_id string, cancer_type string, protein_change string,
        driver_category string, curator_note string
    """,
    "other_mutations": """
        sheet_row long, patient_id string, cancer_type string, protein_change string,
        mutation_class string, curator_note string
    """,
    "wild_type_patients": "sheet_row long, patient_id string",
    "slide_scans": "slide string, width_px int, height_px int, mpp double, thumbnail binary",
    "slide_files": "slide string, content binary",
    "slide_tiles": "slide string, grid_x int, grid_y int, tile_px int, pixels binary",
    "tile_features": """
        slide string, extractor string, grid_x int, grid_y int, features array<float>
    """,
    "store_files": "file_path string, size_bytes long, modified_at timestamp",
    "fold_predictions": """
        run string, file_path string, patient string, y_true int, y_pred0 double, y_pred1 double
    """,
    "extractors": """
        extractor string, num_features int, input_px int, norm_mean array<double>,
        norm_std array<double>, weights array<array<double>>, bias array<double>
    """,
    "mil_models": """
        model string, extractor string, attn_v array<array<double>>, attn_b array<double>,
        attn_w array<double>, head_w array<array<double>>, head_b array<double>
    """,
    "project_configs": "file_path string, body string",
}

SHEET_TABLES = ("driver_mutations", "other_mutations", "wild_type_patients")


def column_types(schema: str) -> dict[str, str]:
    """The columns of one of the schemas above, in order, each with its type."""
    return dict(field.split() for field in schema.split(","))


ANNOTATION_COLUMNS = tuple(column_types(ANNOTATIONS))
