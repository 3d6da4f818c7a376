"""Writers: tables in any format and save mode, raw landing, snapshot publishing."""
