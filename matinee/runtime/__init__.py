"""What every layer needs from a running application: session, files, scratch space and small frames."""
