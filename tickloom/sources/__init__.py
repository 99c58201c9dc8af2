"""Sources and sinks: input tables, the result store, topics, file trees and databases."""
