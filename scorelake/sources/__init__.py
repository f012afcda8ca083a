"""Sources and sinks: landed JSON-line files, datastore trees and exported files."""
