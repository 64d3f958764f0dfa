"""Job definitions. Transformations take and return DataFrames; jobs that write output also take ``Folder``s."""
