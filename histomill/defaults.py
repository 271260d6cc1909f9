"""Default study settings. Most can be overridden through job options."""

# Archive folders in descending priority; unlisted folders tie for the lowest priority.
SOURCE_PRIORITY = ("lung_main", "mutant_scans", "exon_cases")

PRIMARY_TUMOUR = "01"
MAIN_CANCER_TYPE = "LUAD"
SECOND_CANCER_TYPE = "LUSC"
DIAGNOSTIC_SLIDE = "DX"

LABEL_COLUMN = "driver"
CLASS_NAMES = {0: "Wildtype", 1: "Driver"}

TILE_PX = 256
TILE_UM = 128
EXTRACTOR = "vit_large"
SLIDES_PER_BATCH = 150

MODEL = "large_a"
ARCHITECTURE = "attention_mil"
MODEL_TAG = f"{ARCHITECTURE}-{LABEL_COLUMN}"
BAG_SIZE = 512
FOLDS = 3
SEED = 42
