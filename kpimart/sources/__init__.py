"""Sources and sinks: table folders, workbook listings and sheets, catalog pages, the mart store."""
