"""Fixed values of the light-sheet layer formats: request kinds, voxel sizes, grids."""

from __future__ import annotations

# Request kinds whose input is a folder of 2-D slice files.
STACK_KINDS = ("raw", "stitched", "blended", "corrected", "labels_fixed", "labels_adaptive")
# Request kinds whose input is one multi-page 3-D file.
VOLUME_KINDS = ("downsized", "registered", "atlas_mesh")
# Kinds that hold label ids rather than intensities.
LABEL_KINDS = ("labels_fixed", "labels_adaptive", "atlas_mesh")
IMAGE_KINDS = ("raw", "stitched", "blended", "corrected", "downsized", "registered")

# In-plane voxel size in nm for each microscope objective (exact names).
OBJECTIVE_XY_NM = {"4x": 1630, "1.3x": 5000, "1.1x": 5909, "3.6x": 1866}
# Objectives each kind accepts.
KIND_OBJECTIVES = {
    "raw": ("4x", "1.3x", "1.1x"),
    "stitched": ("4x", "1.3x", "1.1x"),
    "blended": ("4x", "1.3x", "1.1x"),
    "corrected": ("3.6x",),
}
# Fixed voxel sizes of annotation stacks, nm (None: z comes from the z step).
LABELS_FIXED_XY_NM = 5000
LABELS_ADAPTIVE_NM = (1866, 1866, 10000)

# Atlas voxel sizes in nm (x, y, z) for registered volumes.
ATLAS_NM = {"princeton": (20000, 20000, 20000), "allen": (25000, 25000, 25000), "paxinos": (10000, 100000, 10000)}
# Order in which atlas names are tried; the first key found in the name wins.
ATLAS_ORDER = {"registered": ("princeton", "allen", "paxinos"), "downsized": ("allen", "princeton", "paxinos")}
# Downsized volumes are resampled by this factor relative to the atlas.
DOWNSIZE_FACTOR = 1.3
# The atlas whose coarse axis is y; its volumes are cut into x-z planes.
Y_SLICED_ATLAS = "paxinos"

# Atlas ontology name -> value of the layer's atlas_type key.
ATLAS_TYPE = {"princeton_mouse": "Princeton", "allen_2017": "Allen"}

# Chunk grids.
INGEST_CHUNK = (1024, 1024, 1)
INGEST_CHUNK_Y = (1024, 1, 1024)
PYRAMID_CHUNK = (128, 128, 64)
MESH_BLOCK = 256

# Fixed file names of 3-D inputs.
ATLAS_MESH_FILE = "annotation_25um_16bit_hierarch_labels.tif"
REGISTERED_REG_FILE = "result.1.tif"
REGISTERED_CELL_FILE = "result.tif"
DOWNSIZED_SUFFIX = "_resampledforelastix.tif"
