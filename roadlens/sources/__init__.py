"""Sources: landed export rows, republished accidents and raw export files."""
