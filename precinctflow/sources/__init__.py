"""Reading raw tables and files, landing bronze tables and publishing layer tables."""
