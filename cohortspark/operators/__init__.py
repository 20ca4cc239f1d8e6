"""DataFrame operators (``DataFrame -> DataFrame``) of the study."""
