"""Reading line tables and text files; writing tab-separated text, bucket folders and copies."""
