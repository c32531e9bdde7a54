-- Stored cells after all uploads.
{{stored_cells}}
